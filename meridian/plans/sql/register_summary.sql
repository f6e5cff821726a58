-- key: source, bank_code, direction, deposit_date
WITH unified AS (
  SELECT *, CASE WHEN bank_code IN ('275', '501') OR COALESCE(starts_with(memo, 'LOCKBOX DEPOSIT SUMMARY'), false)
    THEN 0 ELSE amount END::DECIMAL(18,2) AS counted_amount
  FROM (SELECT DISTINCT * FROM bank_deposits)
  WHERE (source = 'upload' AND deposit_date < DATE '2023-08-29') OR (source = 'bank_feed' AND deposit_date >= DATE '2023-08-29')
     OR source = 'lockbox'
)
SELECT source, bank_code, direction, deposit_date, COUNT(*) AS lines, SUM(amount) AS total, SUM(counted_amount) AS counted,
  COUNT(DISTINCT account) AS accounts
FROM unified GROUP BY 1, 2, 3, 4
