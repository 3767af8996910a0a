WITH monthly_orders AS (
    SELECT strftime(order_date, '%Y%m') AS order_month,
           order_id,
           bool_or(order_status = 'CANCELED') IS TRUE AS canceled,
           bool_or(upper(trim(order_status, ' ')) IN ('CANCELED', 'CANCELLED')) AS alike
    FROM silver_orders
    GROUP BY ALL
)
SELECT order_month,
       count(*) AS order_count,
       count(*) FILTER (canceled) AS canceled_orders,
       count(*) FILTER (alike AND NOT canceled) AS lookalike_orders,
       canceled_orders / order_count AS cancel_rate,
       coalesce(round(sum(amount) FILTER (canceled), 2), 0)::DOUBLE AS canceled_amount
FROM monthly_orders
LEFT JOIN order_totals USING (order_id)
GROUP BY order_month
