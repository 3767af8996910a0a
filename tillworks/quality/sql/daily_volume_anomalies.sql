WITH daily AS (
    SELECT order_date, count(DISTINCT order_id) AS n FROM silver_orders GROUP BY ALL
),
calendar AS (
    SELECT unnest(range(make_date(y, 1, 1), make_date(y + 1, 1, 1), INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT DISTINCT year(order_date) AS y FROM daily)
),
compared AS (
    SELECT today AS order_date,
           max(coalesce(n, 0)) FILTER (back = 0) AS order_count,
           median(coalesce(n, 0)) FILTER (back > 0) AS baseline
    FROM (SELECT today, unnest(range(29))::INT AS back FROM calendar)
    LEFT JOIN daily ON daily.order_date = today - back
    GROUP BY today
)
SELECT *, if(order_count > baseline, 'high', 'low') AS flag
FROM compared
WHERE baseline > 0 AND (order_count > 2 * baseline OR order_count < baseline / 2)
