-- key: order_id
WITH net AS (
  SELECT c.id AS claim_id, c.order_id, c.payer_id, o.product, c.service_date,
    CASE WHEN EXISTS (SELECT 1 FROM payer_contracts k WHERE k.payer_id = c.payer_id AND k.product = o.product
      AND k.start_date <= c.service_date AND (k.end_date IS NULL OR k.end_date > c.service_date)) THEN 'INN' ELSE 'OON' END AS network
  FROM claims c LEFT JOIN test_orders o ON c.order_id = o.id
), lastc AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn FROM claims c) WHERE rn = 1
), first_cash AS (
  SELECT order_id, MIN(d) AS first_cash_date FROM (
    SELECT c.order_id, r.recorded_on AS d FROM remittances r JOIN claims c ON r.claim_id = c.id
    WHERE r.line_type = 'claim' AND r.paid > 0 AND r.duplicate_of IS NULL
    UNION ALL
    SELECT i.order_id, CAST(p.paid_at AS DATE) FROM payments p JOIN invoices i ON p.invoice_id = i.id
    WHERE p.voided_by IS NULL AND p.method <> 'comp' AND p.amount > 0) GROUP BY order_id
), clinic AS (
  SELECT order_id, MIN(CAST(issued_at AS DATE)) AS first_inv FROM invoices WHERE type = 'Physician' GROUP BY order_id
), rec AS (
  SELECT o.id AS order_id, o.bill_type, n.network, CAST(o.completed_on AS DATE) AS completed_date, fc.first_cash_date,
    CASE WHEN o.bill_type = 'clinic' THEN CASE WHEN cl.first_inv IS NULL THEN CAST(o.completed_on AS DATE)
           ELSE GREATEST(CAST(o.completed_on AS DATE), cl.first_inv - 1) END
         WHEN n.network = 'INN' THEN CAST(o.completed_on AS DATE)
         WHEN fc.first_cash_date IS NOT NULL THEN GREATEST(CAST(o.completed_on AS DATE), fc.first_cash_date) END AS recognized_on
  FROM test_orders o
  LEFT JOIN (SELECT order_id, network FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY claim_id DESC) AS rn FROM net) WHERE rn = 1) n
    ON n.order_id = o.id
  LEFT JOIN first_cash fc ON fc.order_id = o.id LEFT JOIN clinic cl ON cl.order_id = o.id
  WHERE o.status = 'completed'
)
SELECT * FROM rec
