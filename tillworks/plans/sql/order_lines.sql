SELECT *, CAST(order_item_subtotal AS DECIMAL(19, 6)) AS amount
FROM silver_order_items
JOIN silver_orders ON order_id = order_item_order_id
