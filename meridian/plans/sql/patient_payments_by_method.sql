-- key: method, day
SELECT p.method, CAST(p.paid_at AS DATE) AS day, COUNT(*) AS payments, SUM(p.amount) AS total,
  ROUND((SUM(p.amount)::DOUBLE / COUNT(*))::DECIMAL(38,8), 2)::DECIMAL(18,2) AS mean
FROM payments p JOIN invoices i ON p.invoice_id = i.id
WHERE i.type = 'Customer' AND p.voided_by IS NULL AND p.method <> 'comp'
GROUP BY 1, 2
