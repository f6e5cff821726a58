-- key: tier
WITH inv AS (
  SELECT id, amount, CAST(issued_at AS DATE) AS issued FROM invoices WHERE type = 'Customer'
), pay AS (
  SELECT p.invoice_id, p.amount, p.method, CAST(p.paid_at AS DATE) - i.issued AS lag
  FROM payments p JOIN inv i ON p.invoice_id = i.id WHERE p.voided_by IS NULL
), per AS (
  SELECT i.id, i.amount,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method = 'comp'), 0) AS comps,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method <> 'comp' AND p.lag <= 30), 0) AS cash_30,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method <> 'comp' AND p.lag <= 60), 0) AS cash_60,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method <> 'comp' AND p.lag <= 90), 0) AS cash_90,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method <> 'comp' AND p.lag <= 120), 0) AS cash_120,
    COALESCE(SUM(p.amount) FILTER (WHERE p.method <> 'comp'), 0) AS cash
  FROM inv i LEFT JOIN pay p ON p.invoice_id = i.id GROUP BY i.id, i.amount
), tiered AS (
  SELECT *, CASE WHEN amount >= 750 THEN '$750+' WHEN amount >= 500 THEN '$500 - $749'
    WHEN amount >= 350 THEN '$350 - $499' WHEN amount > 0 THEN '$1 - $349' WHEN amount = 0 THEN '$0'
    ELSE 'No Invoice Yet' END AS tier FROM per
)
SELECT tier, COUNT(*) AS invoices, SUM(amount) AS invoiced, SUM(comps) AS comps, SUM(cash_30) AS cash_30,
  SUM(cash_60) AS cash_60, SUM(cash_90) AS cash_90, SUM(cash_120) AS cash_120, SUM(cash) AS cash,
  SUM(amount) - SUM(cash) - SUM(comps) AS outstanding,
  CASE WHEN SUM(amount) <> 0 THEN SUM(cash)::DOUBLE / SUM(amount)::DOUBLE END AS rate,
  CASE WHEN SUM(amount) - SUM(comps) <> 0 THEN SUM(cash)::DOUBLE / (SUM(amount) - SUM(comps))::DOUBLE END AS rate_net
FROM tiered GROUP BY tier
