-- key: invoice_id
SELECT i.id AS invoice_id, i.amount,
  COALESCE(SUM(p.amount), 0) AS paid,
  COALESCE(SUM(p.amount) FILTER (WHERE p.paid_at < i.issued_at + INTERVAL 30 DAY), 0) AS paid_30,
  COALESCE(SUM(p.amount) FILTER (WHERE p.paid_at < i.issued_at + INTERVAL 60 DAY), 0) AS paid_60,
  COALESCE(SUM(p.amount) FILTER (WHERE p.paid_at < i.issued_at + INTERVAL 90 DAY), 0) AS paid_90,
  i.amount::DOUBLE * CASE WHEN i.amount > 1000 THEN 0.37 WHEN i.amount > 500 THEN 0.48 WHEN i.amount > 350 THEN 0.60
    WHEN i.amount > 100 THEN 0.75 ELSE 0.90 END AS expected,
  COALESCE(SUM(p.amount), 0)::DOUBLE * CASE
    WHEN DATE '2025-01-01' - CAST(i.issued_at AS DATE) > 90 AND DATE '2025-01-01' - CAST(i.issued_at AS DATE) < 120 THEN 1.08
    WHEN DATE '2025-01-01' - CAST(i.issued_at AS DATE) > 60 AND DATE '2025-01-01' - CAST(i.issued_at AS DATE) <= 90 THEN 1.15
    WHEN DATE '2025-01-01' - CAST(i.issued_at AS DATE) > 30 AND DATE '2025-01-01' - CAST(i.issued_at AS DATE) <= 60 THEN 1.4
    ELSE 1 END AS uplifted
FROM invoices i LEFT JOIN payments p ON p.invoice_id = i.id AND p.method IN ('cc', 'chck', 'et')
WHERE i.type = 'Customer'
GROUP BY i.id, i.amount, i.issued_at
