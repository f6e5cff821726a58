-- key: payer_id, product, start_date, end_date
WITH w AS (SELECT DISTINCT payer_id, product, start_date, end_date FROM payer_contracts)
SELECT a.payer_id, a.product, a.start_date, a.end_date, (a.end_date IS NULL OR a.end_date > a.start_date) AS valid,
  EXISTS (SELECT 1 FROM w b WHERE b.payer_id = a.payer_id AND b.product = a.product
    AND NOT (b.start_date = a.start_date AND b.end_date IS NOT DISTINCT FROM a.end_date)
    AND GREATEST(a.start_date, b.start_date) < LEAST(COALESCE(a.end_date, DATE '9999-12-31'), COALESCE(b.end_date, DATE '9999-12-31'))) AS overlaps
FROM w a
