-- key: market, player_id, day
WITH w AS (
  SELECT *, CASE WHEN type = 'deposit' AND method = 'bank_transfer' THEN requested_at ELSE processed_at END AS dating
  FROM (SELECT DISTINCT * FROM wallet_transactions) WHERE lower(trim(status)) = 'approved'
), d AS (SELECT *, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, dating AT TIME ZONE 'UTC') AS DATE) AS day FROM w WHERE dating IS NOT NULL)
SELECT market, player_id, day,
  COUNT(*) FILTER (WHERE type = 'deposit') AS deposits, COALESCE(SUM(amount) FILTER (WHERE type = 'deposit'), 0) AS deposit_amount,
  COUNT(*) FILTER (WHERE type = 'withdrawal') AS withdrawals,
  COALESCE(SUM(amount) FILTER (WHERE type = 'withdrawal'), 0) AS withdrawal_amount,
  COALESCE(SUM(amount) FILTER (WHERE type = 'correction'), 0) AS corrections
FROM d WHERE day IS NOT NULL GROUP BY 1, 2, 3
