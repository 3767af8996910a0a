WITH matches AS (
    SELECT order_item_subtotal,
           (SELECT count(*) FROM silver_orders WHERE order_id = order_item_order_id) AS order_rows,
           (SELECT count(*) FROM silver_products WHERE product_id = order_item_product_id)
               AS product_rows,
           (SELECT count(*)
            FROM silver_products
            JOIN raw_categories ON category_id = product_category_id
            WHERE product_id = order_item_product_id) AS listings
    FROM silver_order_items
),
outcomes AS (
    SELECT CASE
               WHEN order_rows = 0 THEN 'no_order'
               WHEN product_rows = 0 THEN 'no_product'
               WHEN listings = 0 THEN 'no_category'
               WHEN order_rows * listings = 1 THEN 'counted_once'
               ELSE 'multiplied'
           END AS outcome,
           order_item_subtotal::DECIMAL(19, 6) AS amount,
           order_rows * listings AS weight
    FROM matches
    UNION ALL
    SELECT 'invalid_item', coalesce(order_item_subtotal, 0)::DECIMAL(19, 6), 0
    FROM quarantine_order_items
)
SELECT outcome,
       count(*) AS item_rows,
       round(sum(amount), 2)::DOUBLE AS raw_amount,
       round(sum(amount * weight), 2)::DOUBLE AS reported_amount
FROM outcomes
GROUP BY ALL
