WITH closing_prices AS (
    SELECT product_id, changed_at::DATE AS price_date, product_price AS list_price
    FROM price_updates
    WHERE product_price > 0
    QUALIFY row_number()
            OVER (PARTITION BY product_id, price_date ORDER BY changed_at DESC, update_id DESC) = 1
),
priced AS (
    SELECT order_item_product_id,
           order_item_quantity AS quantity,
           order_item_product_price AS price,
           list_price
    FROM order_lines
    ASOF LEFT JOIN closing_prices ON product_id = order_item_product_id AND order_date >= price_date
)
SELECT order_item_product_id AS product_id,
       count(*) AS line_count,
       count(*) FILTER (list_price IS NULL) AS unlisted_lines,
       count(*) FILTER (price < list_price) AS below_list,
       count(*) FILTER (price > list_price) AS above_list,
       coalesce(round(sum(quantity * (price::DECIMAL(19, 6) - list_price::DECIMAL(19, 6))), 2), 0)
           ::DOUBLE AS price_gap
FROM priced
GROUP BY ALL
