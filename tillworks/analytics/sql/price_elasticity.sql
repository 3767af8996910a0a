WITH centred AS (
    SELECT order_item_product_id AS product_id,
           ln(order_item_product_price) - avg(ln(order_item_product_price)) OVER w AS x,
           ln(order_item_quantity) - avg(ln(order_item_quantity)) OVER w AS y,
           order_item_product_price > min(order_item_product_price) OVER w AS is_dearer
    FROM silver_order_items
    WHERE isfinite(order_item_product_price)
    WINDOW w AS (PARTITION BY order_item_product_id)
)
SELECT product_category_id AS category_id,
       count(*) AS item_rows,
       count(DISTINCT product_id) AS product_count,
       if(bool_or(is_dearer), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
JOIN (SELECT DISTINCT product_id, product_category_id FROM silver_products) USING (product_id)
GROUP BY ALL
