WITH compared AS (
    SELECT *,
           order_item_quantity * order_item_product_price::DECIMAL(19, 6) AS expected,
           order_item_subtotal::DECIMAL(19, 6) - expected AS gap
    FROM silver_order_items
)
SELECT order_item_id,
       order_item_order_id,
       order_item_subtotal,
       expected::DOUBLE AS expected_subtotal,
       gap::DOUBLE AS difference
FROM compared
WHERE abs(gap) > 0.01
