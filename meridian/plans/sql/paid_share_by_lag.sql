-- key: band
WITH inv AS (
  SELECT id, amount, CAST(issued_at AS DATE) AS issued FROM invoices WHERE type = 'Customer' AND amount > 0
), per AS (
  SELECT i.id, i.amount, LEAST(GREATEST(10 * CEIL((CAST(p.paid_at AS DATE) - i.issued) / 10.0), 10), 210)::INT AS band,
    SUM(p.amount) AS paid
  FROM payments p JOIN inv i ON p.invoice_id = i.id
  WHERE p.voided_by IS NULL AND p.method <> 'comp' GROUP BY 1, 2, 3
), bands AS (SELECT UNNEST(range(10, 211, 10))::INT AS band),
n AS (SELECT COUNT(*) AS invoices FROM inv),
grid AS (
  SELECT b.band, i.id, i.amount FROM bands b CROSS JOIN inv i
), shares AS (
  SELECT g.band, AVG(COALESCE(p.paid, 0)::DOUBLE / g.amount::DOUBLE) AS mean_share
  FROM grid g LEFT JOIN per p ON p.id = g.id AND p.band = g.band GROUP BY g.band
)
SELECT b.band, n.invoices, s.mean_share, SUM(s.mean_share) OVER (ORDER BY b.band) AS running_share
FROM bands b CROSS JOIN n LEFT JOIN shares s ON s.band = b.band
