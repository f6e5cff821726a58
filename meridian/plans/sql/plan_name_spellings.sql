-- key: payer_id, plan_name
WITH written AS (
  SELECT payer_id, plan_name, COUNT(*) AS claims, SUM(COALESCE(total_charges, 0)) AS charges
  FROM claims WHERE trim(plan_name) <> '' GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payer_id, lower(trim(plan_name)) ORDER BY claims DESC, plan_name DESC) AS place FROM written
)
SELECT payer_id, MAX(plan_name) FILTER (WHERE place = 1) AS plan_name, COUNT(*) AS spellings, SUM(claims) AS claims,
  SUM(claims) - MAX(claims) AS claims_written_otherwise, SUM(charges) AS charges
FROM ranked GROUP BY payer_id, lower(trim(plan_name)) HAVING COUNT(*) > 1
