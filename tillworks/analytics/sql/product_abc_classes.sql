WITH sold AS (
    SELECT product_id, coalesce(round(sum(amount), 2), 0) AS total, max(order_date) AS last_sold
    FROM (SELECT DISTINCT product_id FROM silver_products)
    LEFT JOIN order_lines ON order_item_product_id = product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER w AS sales_rank,
           sum(total) OVER w AS through,
           sum(total) OVER () AS overall
    FROM sold
    WINDOW w AS (ORDER BY total DESC, product_id)
)
SELECT product_id,
       total::DOUBLE AS revenue,
       last_sold,
       sales_rank,
       through / nullif(overall, 0) AS cumulative_share,
       CASE
           WHEN last_sold IS NULL THEN 'unsold'
           WHEN (through - total) * 100 < overall * 80 THEN 'A'
           WHEN (through - total) * 100 < overall * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
