-- key: market, day
-- approx: players_1=0.05, players_7=0.05, players_30=0.05
WITH r AS (SELECT DISTINCT market, player_id, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day FROM game_rounds WHERE outcome IN ('won', 'lost', 'push')),
spine AS (SELECT market, UNNEST(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r GROUP BY market)
SELECT s.market, s.day, COUNT(DISTINCT r.player_id) FILTER (WHERE r.day = s.day) AS players_1,
  COUNT(DISTINCT r.player_id) FILTER (WHERE r.day > s.day - 7) AS players_7, COUNT(DISTINCT r.player_id) AS players_30
FROM spine s LEFT JOIN r ON r.market = s.market AND r.day BETWEEN s.day - 29 AND s.day GROUP BY 1, 2
