-- key: claim_id
WITH net AS (
  SELECT c.id AS claim_id, c.order_id, c.payer_id, o.product, c.service_date,
    CASE WHEN EXISTS (SELECT 1 FROM payer_contracts k WHERE k.payer_id = c.payer_id AND k.product = o.product
      AND k.start_date <= c.service_date AND (k.end_date IS NULL OR k.end_date > c.service_date)) THEN 'INN' ELSE 'OON' END AS network
  FROM claims c LEFT JOIN test_orders o ON c.order_id = o.id
), lastc AS (
  SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY order_id ORDER BY id DESC) AS rn FROM claims c) WHERE rn = 1
)
SELECT claim_id, order_id, payer_id, product, service_date, network FROM net
