-- key: product, band
WITH inv AS (
  SELECT i.id, i.amount, CAST(i.issued_at AS DATE) AS issued, o.product
  FROM invoices i JOIN test_orders o ON i.order_id = o.id WHERE i.type = 'Customer'
), paid AS (
  SELECT i.product, LEAST(GREATEST(30 * CEIL((CAST(p.paid_at AS DATE) - i.issued) / 30.0), 30), 300)::INT AS band,
    SUM(p.amount) AS paid
  FROM payments p JOIN inv i ON p.invoice_id = i.id
  WHERE p.voided_by IS NULL AND p.method <> 'comp' GROUP BY 1, 2
), bands AS (
  SELECT product, SUM(amount) AS invoiced, UNNEST(range(30, 301, 30))::INT AS band FROM inv GROUP BY product
)
SELECT b.product, b.band, COALESCE(p.paid, 0)::DECIMAL(18,2) AS paid,
  SUM(COALESCE(p.paid, 0)) OVER (PARTITION BY b.product ORDER BY b.band)::DECIMAL(18,2) AS cumulative_paid,
  b.invoiced,
  CASE WHEN b.invoiced <> 0 THEN SUM(COALESCE(p.paid, 0)) OVER (PARTITION BY b.product ORDER BY b.band)::DOUBLE
    / b.invoiced::DOUBLE END AS cumulative_share
FROM bands b LEFT JOIN paid p ON p.product = b.product AND p.band = b.band
