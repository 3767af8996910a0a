SELECT *
FROM raw_order_items
WHERE order_item_id IS NOT NULL
  AND order_item_order_id IS NOT NULL
  AND order_item_product_id IS NOT NULL
  AND order_item_quantity > 0
  AND order_item_subtotal > 0
  AND order_item_product_price > 0
