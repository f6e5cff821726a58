-- key: market, player_id
WITH r AS (SELECT market, player_id, game_type, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day FROM game_rounds WHERE outcome <> 'void'),
f AS (SELECT market, player_id, game_type, MIN(day) AS first_day, MAX(day) AS last_day FROM r GROUP BY 1, 2, 3)
SELECT market, player_id, MIN(first_day) AS first_play, MAX(last_day) AS last_play,
  list(game_type ORDER BY first_day, game_type) AS products_in_order, list(game_type ORDER BY game_type) AS product_set,
  COUNT(*)::INT AS product_count
FROM f GROUP BY 1, 2
