-- key: table_name
SELECT 'bank_deposits' AS table_name, COUNT(*) AS rows, SUM(amount) AS total, MAX(CAST(key AS VARCHAR)) AS max_key FROM bank_deposits
UNION ALL SELECT 'remittances', COUNT(*), SUM(paid), MAX(CAST(id AS VARCHAR)) FROM remittances
UNION ALL SELECT 'payments', COUNT(*), SUM(amount), MAX(CAST(id AS VARCHAR)) FROM payments
UNION ALL SELECT 'invoices', COUNT(*), SUM(amount), MAX(CAST(id AS VARCHAR)) FROM invoices
