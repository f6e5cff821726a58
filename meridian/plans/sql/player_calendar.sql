-- key: player_id, day
WITH p AS (
  SELECT player_id, market, status, vip_level, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, verified_at AT TIME ZONE 'UTC') AS DATE) AS verified_date,
    GREATEST(CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, signup_at AT TIME ZONE 'UTC') AS DATE) - 1, DATE '2023-01-01') AS from_day
  FROM players WHERE NOT internal
)
SELECT player_id, market, CAST(d.day AS DATE) AS day, status, verified_date, vip_level
FROM p, LATERAL (SELECT UNNEST(generate_series(p.from_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS day) d
WHERE p.from_day <= DATE '2024-12-31'
