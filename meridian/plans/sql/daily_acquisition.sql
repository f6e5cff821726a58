-- key: market, day
WITH p AS (SELECT * FROM players WHERE NOT internal),
s AS (
  SELECT market, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, signup_at AT TIME ZONE 'UTC') AS DATE) AS day, COUNT(*) AS registrations, COUNT(*) FILTER (WHERE status = 'active') AS active_registrations,
    COUNT(*) FILTER (WHERE verified_at IS NOT NULL) AS verified_registrations
  FROM p GROUP BY 1, 2
), f AS (
  SELECT market, CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, first_deposit_at AT TIME ZONE 'UTC') AS DATE) AS day, COUNT(*) AS first_deposits FROM p WHERE first_deposit_at IS NOT NULL GROUP BY 1, 2
)
SELECT COALESCE(s.market, f.market) AS market, COALESCE(s.day, f.day) AS day, COALESCE(registrations, 0) AS registrations,
  COALESCE(active_registrations, 0) AS active_registrations, COALESCE(verified_registrations, 0) AS verified_registrations,
  COALESCE(first_deposits, 0) AS first_deposits
FROM s FULL JOIN f ON s.market = f.market AND s.day = f.day
