SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DECIMAL(19, 6))) AS amount
FROM silver_order_items
GROUP BY ALL
