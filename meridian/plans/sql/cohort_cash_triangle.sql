-- key: cohort, network, payer_id, plan_name, plan_type, panel, product
WITH net AS (
  SELECT c.id AS claim_id, c.order_id, c.payer_id, o.product, c.service_date,
    CASE WHEN EXISTS (SELECT 1 FROM payer_contracts k WHERE k.payer_id = c.payer_id AND k.product = o.product
      AND k.start_date <= c.service_date AND (k.end_date IS NULL OR k.end_date > c.service_date)) THEN 'INN' ELSE 'OON' END AS network
  FROM claims c LEFT JOIN test_orders o ON c.order_id = o.id
), lastc AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn FROM claims c) WHERE rn = 1
), ins AS (
  SELECT o.id AS order_id, o.panel, o.product, o.clinic_id, CAST(o.completed_on AS DATE) AS done_on,
    date_trunc('month', CAST(o.completed_on AS DATE))::DATE AS month, l.id AS claim_id, l.payer_id, l.plan_name,
    l.plan_type, l.status AS claim_status, l.total_charges, n.network
  FROM test_orders o JOIN lastc l ON l.order_id = o.id JOIN net n ON n.claim_id = l.id
  WHERE o.status = 'completed' AND o.bill_type = 'insurance'
), cash AS (
  SELECT c.order_id, date_trunc('month', r.recorded_on)::DATE AS m, 'payer' AS src, r.paid AS amt
  FROM remittances r JOIN claims c ON r.claim_id = c.id WHERE r.line_type = 'claim' AND r.duplicate_of IS NULL
  UNION ALL
  SELECT i.order_id, date_trunc('month', CAST(p.paid_at AS DATE))::DATE, 'patient', p.amount
  FROM payments p JOIN invoices i ON p.invoice_id = i.id WHERE i.type = 'Customer' AND p.voided_by IS NULL AND p.method <> 'comp'
), per AS (
  SELECT i.order_id,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 2 MONTH)::DATE), 0) AS payer_cash_m2,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 3 MONTH)::DATE), 0) AS payer_cash_m3,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 4 MONTH)::DATE), 0) AS payer_cash_m4,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 5 MONTH)::DATE), 0) AS payer_cash_m5,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 6 MONTH)::DATE), 0) AS payer_cash_m6,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'payer' AND c.m <= (i.month + INTERVAL 7 MONTH)::DATE), 0) AS payer_cash_m7,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 2 MONTH)::DATE), 0) AS patient_cash_m2,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 3 MONTH)::DATE), 0) AS patient_cash_m3,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 4 MONTH)::DATE), 0) AS patient_cash_m4,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 5 MONTH)::DATE), 0) AS patient_cash_m5,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 6 MONTH)::DATE), 0) AS patient_cash_m6,
    COALESCE(SUM(c.amt) FILTER (WHERE c.src = 'patient' AND c.m <= (i.month + INTERVAL 7 MONTH)::DATE), 0) AS patient_cash_m7
  FROM ins i LEFT JOIN cash c ON c.order_id = i.order_id GROUP BY i.order_id
), tri AS (
  SELECT i.month AS cohort, i.network, i.payer_id, i.plan_name, i.plan_type, i.panel, i.product,
    SUM(i.total_charges) AS charges, COUNT(*) AS orders, SUM(p.payer_cash_m2) AS payer_cash_m2, SUM(p.payer_cash_m3) AS payer_cash_m3, SUM(p.payer_cash_m4) AS payer_cash_m4, SUM(p.payer_cash_m5) AS payer_cash_m5, SUM(p.payer_cash_m6) AS payer_cash_m6, SUM(p.payer_cash_m7) AS payer_cash_m7, SUM(p.patient_cash_m2) AS patient_cash_m2, SUM(p.patient_cash_m3) AS patient_cash_m3, SUM(p.patient_cash_m4) AS patient_cash_m4, SUM(p.patient_cash_m5) AS patient_cash_m5, SUM(p.patient_cash_m6) AS patient_cash_m6, SUM(p.patient_cash_m7) AS patient_cash_m7
  FROM ins i JOIN per p ON p.order_id = i.order_id GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * FROM tri
