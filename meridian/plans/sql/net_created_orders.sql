-- key: product, day
WITH b AS (SELECT MIN(CAST(created_on AS DATE)) AS lo, MAX(CAST(created_on AS DATE)) AS hi FROM test_orders),
days AS (SELECT CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
grid AS (SELECT p.product, d.day FROM (SELECT DISTINCT product FROM test_orders) p CROSS JOIN days d),
c AS (SELECT product, CAST(created_on AS DATE) AS day, COUNT(*) AS n FROM test_orders GROUP BY 1, 2),
f AS (SELECT product, CAST(completed_on AS DATE) AS day, COUNT(*) AS n FROM test_orders WHERE completed_on IS NOT NULL GROUP BY 1, 2)
SELECT g.product, g.day, COALESCE(c.n, 0) AS created, COALESCE(f.n, 0) AS completed, COALESCE(c.n, 0) - COALESCE(f.n, 0) AS net
FROM grid g LEFT JOIN c ON c.product = g.product AND c.day = g.day LEFT JOIN f ON f.product = g.product AND f.day = g.day
