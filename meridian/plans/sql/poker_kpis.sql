-- key: market, month
WITH g AS (
  SELECT market, player_id, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day, SUM(stake) AS handle,
    SUM(COALESCE(win, CASE WHEN outcome = 'push' THEN stake END, 0)) AS wins, SUM(COALESCE(adjustment, 0)) AS adjustments
  FROM (SELECT DISTINCT * FROM game_rounds WHERE outcome IN ('won', 'lost', 'push') AND game_type = 'poker') GROUP BY 1, 2, 3
)
SELECT market, date_trunc('month', day)::DATE AS month, COUNT(DISTINCT player_id) AS players, SUM(handle) AS buy_ins,
  SUM(wins) AS wins, SUM(adjustments) AS adjustments, SUM(handle) - SUM(wins) + SUM(adjustments) AS revenue,
  (SUM(handle) - SUM(wins) + SUM(adjustments))::DOUBLE / COUNT(DISTINCT player_id) AS revenue_per_player
FROM g GROUP BY 1, 2
