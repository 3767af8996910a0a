SELECT integers[1] AS order_item_id,
       integers[2] AS order_item_order_id,
       integers[3] AS order_item_product_id,
       TRY_CAST(integers[4] AS INT) AS order_item_quantity,
       doubles[5] AS order_item_subtotal,
       doubles[6] AS order_item_product_price
FROM export_fields
WHERE file_name = 'order_items.csv'
