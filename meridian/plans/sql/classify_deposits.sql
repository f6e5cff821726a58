-- key: key
WITH unified AS (
  SELECT *, CASE WHEN bank_code IN ('275', '501') OR COALESCE(starts_with(memo, 'LOCKBOX DEPOSIT SUMMARY'), false)
    THEN 0 ELSE amount END::DECIMAL(18,2) AS counted_amount
  FROM (SELECT DISTINCT * FROM bank_deposits)
  WHERE (source = 'upload' AND deposit_date < DATE '2023-08-29') OR (source = 'bank_feed' AND deposit_date >= DATE '2023-08-29')
     OR source = 'lockbox'
), src AS (SELECT * FROM unified), raw AS (
  SELECT *, CASE WHEN contains(memo, 'TRN*1*') THEN regexp_extract(memo, 'TRN\*1\*([^*]*)', 1)
    WHEN contains(memo, 'ET TRN:') THEN regexp_extract(memo, 'ET TRN:([^ ]*)', 1)
    WHEN contains(memo, 'RMR*IV*') THEN regexp_extract(memo, 'RMR\*IV\*([^*]*)', 1)
    WHEN starts_with(memo, '*') THEN regexp_extract(memo, '^\*([^*]*)', 1)
    ELSE reference END AS raw_ref,
  CASE WHEN contains(memo, 'TRN*1*') THEN 1 WHEN contains(memo, 'ET TRN:') THEN 2 WHEN contains(memo, 'RMR*IV*') THEN 3
    WHEN starts_with(memo, '*') THEN 4 ELSE 5 END AS raw_rule
  FROM src
), traced AS (
  SELECT *, CASE WHEN raw_ref IS NULL OR raw_ref = '' THEN NULL
    WHEN ltrim(replace(replace(raw_ref, '*', ''), ' ', ''), '0') <> '' THEN ltrim(replace(replace(raw_ref, '*', ''), ' ', ''), '0')
    WHEN regexp_matches(raw_ref, '[0-9]') THEN raw_ref END AS trace
  FROM raw
)
SELECT key, deposit_date, amount, trace,
  CASE WHEN counted_amount = 0 OR bank_code = '354' THEN 'non_revenue' WHEN COALESCE(starts_with(memo, 'ch_'), false) THEN 'card'
    WHEN bank_code = '195' THEN 'wire' WHEN source = 'lockbox' THEN 'lockbox' WHEN trace IS NOT NULL THEN 'insurer'
    ELSE 'unidentified' END AS category,
  CASE WHEN direction = 'debit' THEN 'refund' ELSE 'payment' END AS flow
FROM traced WHERE NOT COALESCE(starts_with(memo, 'LOCKBOX DEPOSIT SUMMARY'), false)
