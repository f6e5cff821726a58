-- key: product, claim_status, month
WITH net AS (
  SELECT c.id AS claim_id, c.order_id, c.payer_id, o.product, c.service_date,
    CASE WHEN EXISTS (SELECT 1 FROM payer_contracts k WHERE k.payer_id = c.payer_id AND k.product = o.product
      AND k.start_date <= c.service_date AND (k.end_date IS NULL OR k.end_date > c.service_date)) THEN 'INN' ELSE 'OON' END AS network
  FROM claims c LEFT JOIN test_orders o ON c.order_id = o.id
), lastc AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn FROM claims c) WHERE rn = 1
), nia AS (
  SELECT o.product, COALESCE(l.status, 'none') AS claim_status, date_trunc('month', CAST(per.first_issued AS DATE))::DATE AS month,
    COUNT(*) AS orders, ROUND(AVG(per.invoiced - per.comps)::DECIMAL(38,8), 2)::DECIMAL(18,2) AS mean_net
  FROM (
    SELECT i.order_id, SUM(i.amount) AS invoiced, COALESCE(SUM(c.c), 0) AS comps, MIN(i.issued_at) AS first_issued
    FROM invoices i LEFT JOIN (SELECT invoice_id, SUM(amount) AS c FROM payments WHERE method = 'comp' AND voided_by IS NULL
                               GROUP BY invoice_id) c ON c.invoice_id = i.id
    WHERE i.type = 'Customer' GROUP BY i.order_id
  ) per JOIN test_orders o ON o.id = per.order_id LEFT JOIN lastc l ON l.order_id = per.order_id
  GROUP BY 1, 2, 3
)
SELECT * FROM nia
