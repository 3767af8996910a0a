SELECT year(order_date)::INT AS order_year,
       order_status,
       count(DISTINCT order_id) AS order_count,
       sum(order_item_quantity)::BIGINT AS units,
       round(sum(amount), 2)::DOUBLE AS revenue
FROM order_lines
GROUP BY ALL
