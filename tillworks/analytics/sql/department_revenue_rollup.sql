WITH totals AS (
    SELECT year(order_date)::INT AS order_year,
           CASE grouping(category_department_id, category_id)
               WHEN 0 THEN 'category'
               WHEN 1 THEN 'department'
               ELSE 'year'
           END AS grain,
           category_department_id,
           category_id,
           sum(order_item_quantity)::BIGINT AS units,
           round(sum(amount), 2)::DOUBLE AS revenue
    FROM catalogued_lines
    GROUP BY order_year, ROLLUP (category_department_id, category_id)
)
SELECT order_year,
       grain,
       category_department_id AS department_id,
       category_id,
       (SELECT min(d.department_name)
        FROM raw_departments d
        WHERE d.department_id = category_department_id) AS department_name,
       units,
       revenue,
       revenue / nullif(sum(revenue) FILTER (grain = 'year') OVER (PARTITION BY order_year), 0)
           AS year_share
FROM totals
