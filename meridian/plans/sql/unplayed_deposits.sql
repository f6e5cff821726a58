-- key: market, player_id
WITH zone AS (
  SELECT * FROM (VALUES (1, 'America/New_York'), (2, 'America/Chicago'), (3, 'America/Denver'), (4, 'America/Los_Angeles'), (5, 'America/Bogota'), (6, 'America/Lima')) z(market, name)
), cash AS (
  SELECT market, player_id, SUM(amount) FILTER (WHERE type = 'deposit') AS deposited, COALESCE(SUM(amount) FILTER (WHERE type = 'withdrawal'), 0) AS withdrawn,
    MIN(CAST(timezone(z.name, moved_at AT TIME ZONE 'UTC') AS DATE)) FILTER (WHERE type = 'deposit') AS first_deposit
  FROM (SELECT DISTINCT *, CASE WHEN type = 'deposit' AND method = 'bank_transfer' THEN requested_at ELSE processed_at END AS moved_at FROM wallet_transactions) JOIN zone z USING (market)
  WHERE lower(trim(status)) = 'approved' AND moved_at IS NOT NULL GROUP BY 1, 2
), play AS (
  SELECT market, player_id, SUM(stake - bonus_stake) AS staked FROM (SELECT DISTINCT * FROM game_rounds)
  WHERE outcome IN ('won', 'lost', 'push') GROUP BY 1, 2
)
SELECT market, player_id, first_deposit, deposited, withdrawn, COALESCE(staked, 0) AS staked,
  CAST(COALESCE(staked, 0) AS DOUBLE) / CAST(deposited AS DOUBLE) AS turnover, CAST(withdrawn AS DOUBLE) / CAST(deposited AS DOUBLE) AS returned
FROM cash LEFT JOIN play USING (market, player_id)
WHERE deposited > 0 AND CAST(withdrawn AS DOUBLE) / CAST(deposited AS DOUBLE) >= 0.5
  AND CAST(COALESCE(staked, 0) AS DOUBLE) / CAST(deposited AS DOUBLE) < 1
