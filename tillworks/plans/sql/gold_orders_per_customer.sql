SELECT concat_ws(' ', customer_fname, customer_lname) AS FULL_NAME, count(*) AS Q_ORDER
FROM silver_orders
JOIN silver_customer ON customer_id = order_customer_id
GROUP BY ALL
