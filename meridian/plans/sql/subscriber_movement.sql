-- key: month
WITH s AS (SELECT user_id, started_on, greatest(ended_on, started_on) AS ended_on, ended_on IS NULL AS runs FROM subscriptions WHERE plan NOT IN ('test', 'free')),
e AS (SELECT user_id, started_on, CASE WHEN runs THEN DATE '9999-12-31' ELSE ended_on END AS ended_on FROM s),
f AS (SELECT *, COALESCE(started_on - MAX(ended_on) OVER (PARTITION BY user_id ORDER BY started_on, ended_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 15, true) AS fresh FROM e),
g AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY user_id ORDER BY started_on, ended_on ROWS UNBOUNDED PRECEDING) AS n FROM f),
stay AS (SELECT user_id, n, MIN(started_on) AS a, MAX(ended_on) AS b FROM g GROUP BY 1, 2),
months AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(a)), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month FROM stay),
m AS (SELECT month, (SELECT COUNT(*) FROM stay WHERE n = 1 AND date_trunc('month', a) = month) AS joined, (SELECT COUNT(*) FROM stay WHERE n > 1 AND date_trunc('month', a) = month) AS returned,
  (SELECT COUNT(*) FROM stay WHERE date_trunc('month', b) = month) AS lost,
  (SELECT COUNT(*) FROM stay WHERE a < month + INTERVAL 1 MONTH AND b >= month + INTERVAL 1 MONTH) AS closing,
  (SELECT COUNT(*) FROM stay WHERE a < month + INTERVAL 1 MONTH AND b >= month + INTERVAL 1 MONTH AND user_id NOT IN (SELECT user_id FROM device_sessions
    WHERE joined_at < month + INTERVAL 1 MONTH AND (revoked_at IS NULL OR revoked_at > month + INTERVAL 1 MONTH))) AS dormant FROM months)
SELECT month, closing - joined - returned + lost AS opening, joined, returned, lost, closing, dormant FROM m
