-- key: round_id
SELECT *, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day
FROM (SELECT DISTINCT * FROM game_rounds)
WHERE outcome IN ('won', 'lost', 'push', 'void', 'open') AND stake >= 0 AND bonus_stake >= 0 AND bonus_stake <= stake
  AND ((win IS NULL) = (outcome = 'open')) AND played_at IS NOT NULL AND ingested_at IS NOT NULL AND market BETWEEN 1 AND 6
