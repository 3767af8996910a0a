WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY order_customer_id) AS first_date
    FROM silver_orders
),
members AS (
    SELECT order_customer_id,
           strftime(first_date, '%Y%m') AS cohort_month,
           date_diff('month', first_date, order_date)::INT AS months_since,
           count(DISTINCT order_customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
)
SELECT cohort_month,
       months_since,
       count(DISTINCT order_customer_id) AS active_customers,
       cohort_size,
       active_customers / cohort_size AS retention
FROM members
GROUP BY cohort_month, months_since, cohort_size
