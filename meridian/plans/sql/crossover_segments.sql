-- key: market, player_id
WITH r AS (SELECT market, player_id, game_type, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day FROM game_rounds WHERE outcome <> 'void'),
f AS (SELECT market, player_id, game_type, MIN(day) AS first_day FROM r GROUP BY 1, 2, 3),
o AS (SELECT *, row_number() OVER (PARTITION BY market, player_id ORDER BY first_day, game_type) AS n,
  COUNT(*) OVER (PARTITION BY market, player_id) AS k FROM f)
SELECT a.market, a.player_id, CASE WHEN a.k = 1 THEN 'single' ELSE 'crossover' END AS segment,
  a.game_type AS first_product, b.game_type AS second_product,
  CASE WHEN a.k > 1 THEN a.game_type || ' to ' || b.game_type END AS direction,
  CASE WHEN a.k > 1 THEN (b.first_day - a.first_day)::INT END AS days_to_second
FROM o a LEFT JOIN o b ON a.market = b.market AND a.player_id = b.player_id AND b.n = 2
WHERE a.n = 1
