WITH yearly AS (
    SELECT year(order_date)::INT AS order_year,
           category_id,
           product_id,
           sum(order_item_quantity)::BIGINT AS units,
           round(sum(amount), 2) AS sold
    FROM catalogued_lines
    GROUP BY ALL
),
earlier AS (
    SELECT order_year + 1 AS order_year, category_id, product_id, units AS old_units, sold AS old_sold
    FROM yearly
),
compared AS (
    SELECT *, CAST(old_sold::DOUBLE * units / old_units AS DECIMAL(19, 6)) AS at_old_price
    FROM yearly FULL JOIN earlier USING (order_year, category_id, product_id)
)
SELECT order_year,
       category_id,
       coalesce(sum(old_sold), 0)::DOUBLE AS previous_revenue,
       coalesce(round(sum(at_old_price - old_sold), 2), 0)::DOUBLE AS volume_effect,
       coalesce(round(sum(sold - at_old_price), 2), 0)::DOUBLE AS price_effect,
       sum(if(old_sold IS NULL, sold, 0))::DOUBLE AS new_products,
       sum(if(sold IS NULL, -old_sold, 0))::DOUBLE AS dropped_products,
       coalesce(sum(sold), 0)::DOUBLE AS revenue
FROM compared
WHERE order_year IN (SELECT order_year FROM yearly INTERSECT SELECT order_year FROM earlier)
GROUP BY order_year, category_id
