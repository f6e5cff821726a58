-- key: market, day
-- approx: players=0.05
SELECT market, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day, COUNT(DISTINCT player_id) AS players
FROM game_rounds WHERE outcome IN ('won', 'lost', 'push') GROUP BY 1, 2
