-- key: market, month
WITH g AS (
  SELECT market, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, played_at AT TIME ZONE 'UTC') AS DATE) AS day, COUNT(*) AS bets, SUM(stake) AS handle,
    SUM(COALESCE(win, CASE WHEN outcome = 'push' THEN stake END, 0)) AS wins,
    SUM(stake) - SUM(COALESCE(win, CASE WHEN outcome = 'push' THEN stake END, 0)) + SUM(COALESCE(adjustment, 0)) AS ggr
  FROM (SELECT DISTINCT * FROM game_rounds WHERE outcome IN ('won', 'lost', 'push')) GROUP BY market, player_id, day, game_type
), r AS (SELECT *, COALESCE(CASE market WHEN 5 THEN 3900.0 WHEN 6 THEN 3.75 END, 1.0) AS rate FROM g)
SELECT market, date_trunc('month', day)::DATE AS month, SUM(bets) AS bets, SUM(handle::DOUBLE / rate) AS handle,
  SUM(wins::DOUBLE / rate) AS wins, SUM(ggr::DOUBLE / rate) AS ggr
FROM r GROUP BY 1, 2
