SELECT *,
       concat_ws(
           ',',
           if(order_item_id IS NULL, 'order_item_id', NULL),
           if(order_item_order_id IS NULL, 'order_item_order_id', NULL),
           if(order_item_product_id IS NULL, 'order_item_product_id', NULL),
           if(order_item_quantity > 0, NULL, 'order_item_quantity'),
           if(order_item_subtotal > 0, NULL, 'order_item_subtotal'),
           if(order_item_product_price > 0, NULL, 'order_item_product_price')
       ) AS failed_columns
FROM raw_order_items
WHERE failed_columns <> ''
