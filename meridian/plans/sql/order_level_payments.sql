-- key: order_id
SELECT o.id AS order_id,
  COALESCE((SELECT SUM(p.amount) FROM payments p JOIN invoices i ON p.invoice_id = i.id
            WHERE i.order_id = o.id AND i.type = 'Customer' AND p.voided_by IS NULL AND p.method <> 'comp'), 0)::DECIMAL(18,2) AS patient_cash,
  COALESCE((SELECT SUM(r.paid) FROM remittances r JOIN claims c ON r.claim_id = c.id
            WHERE c.order_id = o.id AND r.line_type = 'claim' AND r.duplicate_of IS NULL), 0)::DECIMAL(18,2) AS insurer_cash,
  COALESCE((SELECT SUM(p.amount) FROM payments p JOIN invoices i ON p.invoice_id = i.id
            WHERE i.order_id = o.id AND i.type = 'Physician' AND p.voided_by IS NULL AND p.method <> 'comp'), 0)::DECIMAL(18,2) AS clinic_cash,
  COALESCE((SELECT SUM(p.amount) FROM payments p JOIN invoices i ON p.invoice_id = i.id
            WHERE i.order_id = o.id AND p.voided_by IS NULL AND p.method = 'comp'), 0)::DECIMAL(18,2) AS comp_amount
FROM test_orders o
