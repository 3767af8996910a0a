SELECT *
FROM silver_orders
WHERE order_id NOT IN (SELECT order_id FROM deciding_order_changes)
UNION ALL
SELECT order_id, order_date, order_customer_id, order_status
FROM deciding_order_changes
WHERE change_type <> 'D'
