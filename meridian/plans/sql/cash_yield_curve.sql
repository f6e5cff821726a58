-- key: week
WITH o AS (
  SELECT id, CAST(completed_on AS DATE) AS done, date_trunc('week', CAST(completed_on AS DATE))::DATE AS week
  FROM test_orders WHERE status = 'completed' AND bill_type = 'insurance'
), cash AS (
  SELECT c.order_id, r.recorded_on AS cash_on, r.paid AS amount
  FROM remittances r JOIN claims c ON r.claim_id = c.id
  WHERE r.line_type = 'claim' AND r.duplicate_of IS NULL
  UNION ALL
  SELECT i.order_id, CAST(p.paid_at AS DATE), p.amount
  FROM payments p JOIN invoices i ON p.invoice_id = i.id
  WHERE p.voided_by IS NULL AND p.method <> 'comp'
), per AS (
  SELECT o.week,
    SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 15) AS c15, SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 30) AS c30,
    SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 45) AS c45, SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 60) AS c60,
    SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 90) AS c90, SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 120) AS c120,
    SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 180) AS c180, SUM(c.amount) FILTER (WHERE c.cash_on - o.done <= 365) AS c365
  FROM o JOIN cash c ON c.order_id = o.id GROUP BY o.week
), n AS (SELECT week, COUNT(*) AS orders FROM o GROUP BY week)
SELECT n.week, n.orders,
  COALESCE(c15, 0)::DECIMAL(18,2) AS cash_15, COALESCE(c30, 0)::DECIMAL(18,2) AS cash_30,
  COALESCE(c45, 0)::DECIMAL(18,2) AS cash_45, COALESCE(c60, 0)::DECIMAL(18,2) AS cash_60,
  COALESCE(c90, 0)::DECIMAL(18,2) AS cash_90, COALESCE(c120, 0)::DECIMAL(18,2) AS cash_120,
  COALESCE(c180, 0)::DECIMAL(18,2) AS cash_180, COALESCE(c365, 0)::DECIMAL(18,2) AS cash_365,
  CASE WHEN n.week + 20 <= DATE '2025-01-01' THEN COALESCE(c15, 0)::DOUBLE / n.orders END AS mean_15,
  CASE WHEN n.week + 35 <= DATE '2025-01-01' THEN COALESCE(c30, 0)::DOUBLE / n.orders END AS mean_30,
  CASE WHEN n.week + 50 <= DATE '2025-01-01' THEN COALESCE(c45, 0)::DOUBLE / n.orders END AS mean_45,
  CASE WHEN n.week + 65 <= DATE '2025-01-01' THEN COALESCE(c60, 0)::DOUBLE / n.orders END AS mean_60,
  CASE WHEN n.week + 95 <= DATE '2025-01-01' THEN COALESCE(c90, 0)::DOUBLE / n.orders END AS mean_90,
  CASE WHEN n.week + 125 <= DATE '2025-01-01' THEN COALESCE(c120, 0)::DOUBLE / n.orders END AS mean_120,
  CASE WHEN n.week + 185 <= DATE '2025-01-01' THEN COALESCE(c180, 0)::DOUBLE / n.orders END AS mean_180,
  CASE WHEN n.week + 370 <= DATE '2025-01-01' THEN COALESCE(c365, 0)::DOUBLE / n.orders END AS mean_365
FROM n LEFT JOIN per p ON p.week = n.week
