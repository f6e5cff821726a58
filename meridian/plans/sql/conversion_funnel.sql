-- key: market, month
SELECT market, date_trunc('month', CAST(timezone(CASE market WHEN 1 THEN 'America/New_York' WHEN 2 THEN 'America/Chicago' WHEN 3 THEN 'America/Denver' WHEN 4 THEN 'America/Los_Angeles' WHEN 5 THEN 'America/Bogota' WHEN 6 THEN 'America/Lima' END, signup_at AT TIME ZONE 'UTC') AS DATE))::DATE AS month, COUNT(*) AS registered,
  COUNT(verified_at) AS verified, COUNT(first_deposit_at) AS depositors,
  COUNT(verified_at)::DOUBLE / COUNT(*) AS verified_rate, COUNT(first_deposit_at)::DOUBLE / COUNT(*) AS ftd_rate,
  CASE WHEN COUNT(verified_at) > 0 THEN COUNT(first_deposit_at)::DOUBLE / COUNT(verified_at) END AS ftd_of_verified
FROM players WHERE NOT internal GROUP BY 1, 2
