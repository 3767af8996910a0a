SELECT *
FROM raw_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
