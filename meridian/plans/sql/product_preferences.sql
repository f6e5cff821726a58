-- key: market, player_id
WITH r AS (
  SELECT market, player_id, game_type, outcome, stake,
    CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver'
      WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END,
      played_at AT TIME ZONE 'UTC') AS DATE) AS day
  FROM (SELECT DISTINCT ON (round_id) * FROM game_rounds) WHERE outcome <> 'void'
), per AS (
  SELECT market, player_id, game_type, MIN(day) AS first_day,
    COALESCE(SUM(stake) FILTER (WHERE outcome IN ('won', 'lost', 'push')), 0) AS handle
  FROM r GROUP BY 1, 2, 3
)
SELECT market, player_id, string_agg(game_type, ', ' ORDER BY first_day, game_type) AS products,
  arg_min(game_type, (-handle, game_type)) AS favourite
FROM per GROUP BY 1, 2
