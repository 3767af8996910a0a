WITH sold AS (
    SELECT year(order_date)::INT AS order_year,
           category_id,
           product_id,
           sum(order_item_quantity)::BIGINT AS units,
           round(sum(amount), 2)::DOUBLE AS revenue
    FROM catalogued_lines
    GROUP BY ALL
)
SELECT order_year, category_id, (row_number() OVER w)::INT AS sales_rank, product_id, units, revenue
FROM sold
WINDOW w AS (PARTITION BY order_year, category_id ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 10
