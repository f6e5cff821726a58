-- key: order_id
WITH selfpay AS (
  SELECT o.id AS order_id, date_trunc('month', CAST(o.completed_on AS DATE))::DATE AS month, o.product, SUM(i.amount) AS invoiced,
    ROUND(SUM(i.amount) * 0.95, 2)::DECIMAL(18,2) AS revenue
  FROM test_orders o JOIN invoices i ON i.order_id = o.id AND i.type = 'Customer'
  WHERE o.bill_type = 'self_pay' AND o.status = 'completed' GROUP BY o.id, o.completed_on, o.product
)
SELECT order_id, month, invoiced, revenue FROM selfpay
