-- key: key
WITH src AS (SELECT DISTINCT * FROM bank_deposits), raw AS (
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
SELECT key, trace, CASE WHEN trace IS NOT NULL THEN raw_rule END AS rule FROM traced
