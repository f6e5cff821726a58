-- key: order_id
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
),
lb_inn AS (
  SELECT (cohort + INTERVAL 3 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m2::DOUBLE AS payer, patient_cash_m2::DOUBLE / (1 - 0.4) AS patient FROM tri WHERE network = 'INN'
  UNION ALL SELECT (cohort + INTERVAL 4 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m3::DOUBLE AS payer, patient_cash_m3::DOUBLE / (1 - 0.25) AS patient FROM tri WHERE network = 'INN'
  UNION ALL SELECT (cohort + INTERVAL 5 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m4::DOUBLE AS payer, patient_cash_m4::DOUBLE / (1 - 0.15) AS patient FROM tri WHERE network = 'INN'
  UNION ALL SELECT (cohort + INTERVAL 6 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m5::DOUBLE AS payer, patient_cash_m5::DOUBLE / (1 - 0.1) AS patient FROM tri WHERE network = 'INN'
  UNION ALL SELECT (cohort + INTERVAL 7 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m6::DOUBLE AS payer, patient_cash_m6::DOUBLE / (1 - 0.06) AS patient FROM tri WHERE network = 'INN'
  UNION ALL SELECT (cohort + INTERVAL 8 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m7::DOUBLE AS payer, patient_cash_m7::DOUBLE / (1 - 0.04) AS patient FROM tri WHERE network = 'INN'
),
ip1 AS (SELECT month, payer_id, plan_name, plan_type, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, plan_name, plan_type, panel, product),
ip2 AS (SELECT month, payer_id, plan_type, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, plan_type, panel, product),
ip3 AS (SELECT month, payer_id, plan_name, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, plan_name, panel, product),
ip4 AS (SELECT month, payer_id, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, panel, product),
ip5 AS (SELECT month, payer_id, panel, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, panel),
ip6 AS (SELECT month, payer_id, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, payer_id, product),
ip7 AS (SELECT month, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_inn GROUP BY month, product),
inn_tgt AS (SELECT DISTINCT month, payer_id, plan_name, plan_type, panel, product FROM ins WHERE network = 'INN'),
inn_rates AS (
  SELECT t.month, t.payer_id, t.plan_name, t.plan_type, t.panel, t.product,
    CASE WHEN ip1.o >= 4 THEN 1 WHEN ip2.o >= 4 THEN 2 WHEN ip3.o >= 4 THEN 3 WHEN ip4.o >= 4 THEN 4 WHEN ip5.o >= 4 THEN 5 WHEN ip6.o >= 4 THEN 6 WHEN ip7.o >= 4 THEN 7 END AS level,
    CASE WHEN ip1.o >= 4 THEN ip1.py / NULLIF(ip1.c, 0)::DOUBLE WHEN ip2.o >= 4 THEN ip2.py / NULLIF(ip2.c, 0)::DOUBLE WHEN ip3.o >= 4 THEN ip3.py / NULLIF(ip3.c, 0)::DOUBLE WHEN ip4.o >= 4 THEN ip4.py / NULLIF(ip4.c, 0)::DOUBLE WHEN ip5.o >= 4 THEN ip5.py / NULLIF(ip5.c, 0)::DOUBLE WHEN ip6.o >= 4 THEN ip6.py / NULLIF(ip6.c, 0)::DOUBLE WHEN ip7.o >= 4 THEN ip7.py / NULLIF(ip7.c, 0)::DOUBLE END AS rate,
    CASE WHEN ip1.o >= 4 THEN ip1.pt / NULLIF(ip1.o, 0) WHEN ip2.o >= 4 THEN ip2.pt / NULLIF(ip2.o, 0) WHEN ip3.o >= 4 THEN ip3.pt / NULLIF(ip3.o, 0) WHEN ip4.o >= 4 THEN ip4.pt / NULLIF(ip4.o, 0) WHEN ip5.o >= 4 THEN ip5.pt / NULLIF(ip5.o, 0) WHEN ip6.o >= 4 THEN ip6.pt / NULLIF(ip6.o, 0) WHEN ip7.o >= 4 THEN ip7.pt / NULLIF(ip7.o, 0) END AS mean_patient
  FROM inn_tgt t
  LEFT JOIN ip1 ON ip1.month = t.month AND ip1.payer_id = t.payer_id AND ip1.plan_name = t.plan_name AND ip1.plan_type = t.plan_type AND ip1.panel = t.panel AND ip1.product = t.product
  LEFT JOIN ip2 ON ip2.month = t.month AND ip2.payer_id = t.payer_id AND ip2.plan_type = t.plan_type AND ip2.panel = t.panel AND ip2.product = t.product
  LEFT JOIN ip3 ON ip3.month = t.month AND ip3.payer_id = t.payer_id AND ip3.plan_name = t.plan_name AND ip3.panel = t.panel AND ip3.product = t.product
  LEFT JOIN ip4 ON ip4.month = t.month AND ip4.payer_id = t.payer_id AND ip4.panel = t.panel AND ip4.product = t.product
  LEFT JOIN ip5 ON ip5.month = t.month AND ip5.payer_id = t.payer_id AND ip5.panel = t.panel
  LEFT JOIN ip6 ON ip6.month = t.month AND ip6.payer_id = t.payer_id AND ip6.product = t.product
  LEFT JOIN ip7 ON ip7.month = t.month AND ip7.product = t.product
),
lb_oon AS (
  SELECT (cohort + INTERVAL 3 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m2::DOUBLE / (1 - 0.4) AS payer, patient_cash_m2::DOUBLE / (1 - 0.4) AS patient FROM tri WHERE network = 'OON'
  UNION ALL SELECT (cohort + INTERVAL 4 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m3::DOUBLE / (1 - 0.25) AS payer, patient_cash_m3::DOUBLE / (1 - 0.25) AS patient FROM tri WHERE network = 'OON'
  UNION ALL SELECT (cohort + INTERVAL 5 MONTH)::DATE AS month, payer_id, plan_name, plan_type, panel, product, orders, charges, payer_cash_m4::DOUBLE / (1 - 0.15) AS payer, patient_cash_m4::DOUBLE / (1 - 0.15) AS patient FROM tri WHERE network = 'OON'
),
op1 AS (SELECT month, payer_id, plan_name, plan_type, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, plan_name, plan_type, panel, product),
op2 AS (SELECT month, payer_id, plan_name, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, plan_name, panel, product),
op3 AS (SELECT month, payer_id, plan_type, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, plan_type, panel, product),
op4 AS (SELECT month, payer_id, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, panel, product),
op5 AS (SELECT month, payer_id, panel, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, panel),
op6 AS (SELECT month, payer_id, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, payer_id, product),
op7 AS (SELECT month, panel, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, panel, product),
op8 AS (SELECT month, product, SUM(orders) AS o, SUM(charges) AS c, SUM(payer) AS py, SUM(patient) AS pt FROM lb_oon GROUP BY month, product),
oon_tgt AS (SELECT DISTINCT month, payer_id, plan_name, plan_type, panel, product FROM ins WHERE network = 'OON'),
oon_rates AS (
  SELECT t.month, t.payer_id, t.plan_name, t.plan_type, t.panel, t.product,
    CASE WHEN (op1.o > 0 OR op1.py <> 0) THEN 1 WHEN (op2.o > 0 OR op2.py <> 0) THEN 2 WHEN (op3.o > 0 OR op3.py <> 0) THEN 3 WHEN (op4.o > 0 OR op4.py <> 0) THEN 4 WHEN (op5.o > 0 OR op5.py <> 0) THEN 5 WHEN (op6.o > 0 OR op6.py <> 0) THEN 6 WHEN (op7.o > 0 OR op7.py <> 0) THEN 7 WHEN (op8.o > 0 OR op8.py <> 0) THEN 8 END AS rate_level,
    CASE WHEN (op1.o > 0 OR op1.py <> 0) THEN LEAST(op1.py / NULLIF(op1.c, 0)::DOUBLE, 1.0) WHEN (op2.o > 0 OR op2.py <> 0) THEN LEAST(op2.py / NULLIF(op2.c, 0)::DOUBLE, 1.0) WHEN (op3.o > 0 OR op3.py <> 0) THEN LEAST(op3.py / NULLIF(op3.c, 0)::DOUBLE, 1.0) WHEN (op4.o > 0 OR op4.py <> 0) THEN LEAST(op4.py / NULLIF(op4.c, 0)::DOUBLE, 1.0) WHEN (op5.o > 0 OR op5.py <> 0) THEN LEAST(op5.py / NULLIF(op5.c, 0)::DOUBLE, 1.0) WHEN (op6.o > 0 OR op6.py <> 0) THEN LEAST(op6.py / NULLIF(op6.c, 0)::DOUBLE, 1.0) WHEN (op7.o > 0 OR op7.py <> 0) THEN LEAST(op7.py / NULLIF(op7.c, 0)::DOUBLE, 1.0) WHEN (op8.o > 0 OR op8.py <> 0) THEN LEAST(op8.py / NULLIF(op8.c, 0)::DOUBLE, 1.0) END AS rate,
    CASE WHEN op1.o > 0 THEN 1 WHEN op2.o > 0 THEN 2 WHEN op3.o > 0 THEN 3 WHEN op4.o > 0 THEN 4 WHEN op5.o > 0 THEN 5 WHEN op6.o > 0 THEN 6 WHEN op7.o > 0 THEN 7 WHEN op8.o > 0 THEN 8 END AS mean_level,
    CASE WHEN op1.o > 0 THEN op1.pt / NULLIF(op1.o, 0) WHEN op2.o > 0 THEN op2.pt / NULLIF(op2.o, 0) WHEN op3.o > 0 THEN op3.pt / NULLIF(op3.o, 0) WHEN op4.o > 0 THEN op4.pt / NULLIF(op4.o, 0) WHEN op5.o > 0 THEN op5.pt / NULLIF(op5.o, 0) WHEN op6.o > 0 THEN op6.pt / NULLIF(op6.o, 0) WHEN op7.o > 0 THEN op7.pt / NULLIF(op7.o, 0) WHEN op8.o > 0 THEN op8.pt / NULLIF(op8.o, 0) END AS mean_patient
  FROM oon_tgt t
  LEFT JOIN op1 ON op1.month = t.month AND op1.payer_id = t.payer_id AND op1.plan_name = t.plan_name AND op1.plan_type = t.plan_type AND op1.panel = t.panel AND op1.product = t.product
  LEFT JOIN op2 ON op2.month = t.month AND op2.payer_id = t.payer_id AND op2.plan_name = t.plan_name AND op2.panel = t.panel AND op2.product = t.product
  LEFT JOIN op3 ON op3.month = t.month AND op3.payer_id = t.payer_id AND op3.plan_type = t.plan_type AND op3.panel = t.panel AND op3.product = t.product
  LEFT JOIN op4 ON op4.month = t.month AND op4.payer_id = t.payer_id AND op4.panel = t.panel AND op4.product = t.product
  LEFT JOIN op5 ON op5.month = t.month AND op5.payer_id = t.payer_id AND op5.panel = t.panel
  LEFT JOIN op6 ON op6.month = t.month AND op6.payer_id = t.payer_id AND op6.product = t.product
  LEFT JOIN op7 ON op7.month = t.month AND op7.panel = t.panel AND op7.product = t.product
  LEFT JOIN op8 ON op8.month = t.month AND op8.product = t.product
),
all_rates AS (
  SELECT month, payer_id, plan_name, plan_type, panel, product, rate, mean_patient, 'INN' AS network FROM inn_rates
  UNION ALL SELECT month, payer_id, plan_name, plan_type, panel, product, rate, mean_patient, 'OON' FROM oon_rates
), accrued AS (
  SELECT i.order_id, i.month, i.network, i.product, i.total_charges,
    ROUND((CASE WHEN i.claim_status IN ('denied', 'written_off') THEN 0 WHEN i.network = 'OON' AND r.rate IS NOT NULL THEN LEAST(r.rate * i.total_charges::DOUBLE, i.total_charges::DOUBLE) ELSE r.rate * i.total_charges::DOUBLE END)::DECIMAL(38,8), 2)::DECIMAL(18,2) AS payer_revenue,
    ROUND((CASE WHEN i.claim_status IN ('denied', 'written_off') THEN 0 ELSE r.mean_patient END)::DECIMAL(38,8), 2)::DECIMAL(18,2) AS patient_revenue
  FROM ins i LEFT JOIN all_rates r ON r.month = i.month AND r.network = i.network AND r.payer_id IS NOT DISTINCT FROM i.payer_id AND r.plan_name IS NOT DISTINCT FROM i.plan_name AND r.plan_type IS NOT DISTINCT FROM i.plan_type AND r.panel IS NOT DISTINCT FROM i.panel AND r.product IS NOT DISTINCT FROM i.product
)
SELECT order_id, month, network, payer_revenue, patient_revenue FROM accrued
