-- key: snapshot, table_name
SELECT '2024-12-31' AS snapshot, 'bank_deposits' AS table_name, COUNT(*) AS rows FROM bank_deposits
UNION ALL SELECT '2024-12-31', 'remittances', COUNT(*) FROM remittances
UNION ALL SELECT '2024-12-31', 'payments', COUNT(*) FROM payments
UNION ALL SELECT '2024-12-31', 'invoices', COUNT(*) FROM invoices
UNION ALL SELECT '2024-12-31', 'claims', COUNT(*) FROM claims
UNION ALL SELECT '2024-12-31', 'test_orders', COUNT(*) FROM test_orders
