-- key: order_id, day, method
WITH net AS (
  SELECT c.id, c.order_id,
    CASE WHEN EXISTS (SELECT 1 FROM payer_contracts k WHERE k.payer_id = c.payer_id AND k.product = o.product
      AND k.start_date <= c.service_date AND (k.end_date IS NULL OR k.end_date > c.service_date)) THEN 'INN' ELSE 'OON' END AS network
  FROM claims c LEFT JOIN test_orders o ON c.order_id = o.id
), last AS (
  SELECT order_id, network FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn FROM net) WHERE rn = 1
), pay AS (
  SELECT i.order_id, CAST(p.paid_at AS DATE) AS day, p.method, p.amount
  FROM payments p JOIN invoices i ON p.invoice_id = i.id LEFT JOIN test_orders o ON o.id = i.order_id
  WHERE p.voided_by IS NULL AND p.method IN ('comp', 'ref', 'transfer')
    AND NOT (p.method = 'comp' AND o.status IS NOT DISTINCT FROM 'canceled')
)
SELECT p.order_id, p.day, p.method, SUM(p.amount) AS amount, COUNT(*) AS payments,
  strftime(p.day, '%Y') || '-Q' || CAST(quarter(p.day) AS VARCHAR) AS quarter, l.network
FROM pay p LEFT JOIN last l ON l.order_id = p.order_id
GROUP BY p.order_id, p.day, p.method, l.network
