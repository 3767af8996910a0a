WITH daily AS (
    SELECT order_date, sum(amount) AS sold FROM order_lines GROUP BY ALL
),
calendar AS (
    SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM (SELECT DISTINCT year(order_date) AS y FROM daily)
),
series AS (
    SELECT order_date, coalesce(sold, 0) AS amount FROM calendar LEFT JOIN daily USING (order_date)
)
SELECT order_date,
       round(amount, 2)::DOUBLE AS revenue,
       round(sum(amount) OVER (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING), 2)::DOUBLE
           AS revenue_7d,
       round(sum(amount) OVER (ORDER BY order_date RANGE INTERVAL 27 DAY PRECEDING), 2)::DOUBLE
           AS revenue_28d,
       round(sum(amount) OVER (PARTITION BY year(order_date) ORDER BY order_date), 2)::DOUBLE
           AS revenue_ytd
FROM series
