SELECT order_id AS ORDER_ID,
       round(amount, 2)::DOUBLE AS TOTAL,
       order_date AS ORDER_DATE,
       order_customer_id AS CUSTOMER_ID,
       order_status AS ORDER_STATUS
FROM silver_orders
JOIN order_totals USING (order_id)
WHERE order_status = 'CANCELED' AND round(amount, 2) > 1000
