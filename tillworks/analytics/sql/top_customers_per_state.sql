WITH spending AS (
    SELECT order_customer_id AS customer_id,
           count(DISTINCT order_id) AS order_count,
           round(sum(amount), 2) AS total
    FROM order_lines
    GROUP BY ALL
),
states AS (
    SELECT DISTINCT customer_id, upper(trim(customer_state, ' ')) AS customer_state
    FROM silver_customer
)
SELECT customer_state,
       (row_number() OVER (PARTITION BY customer_state ORDER BY total DESC, customer_id))::INT
           AS sales_rank,
       customer_id,
       order_count,
       total::DOUBLE AS revenue,
       total / nullif(sum(total) OVER (PARTITION BY customer_state), 0) AS state_share
FROM spending
JOIN states USING (customer_id)
QUALIFY sales_rank <= 10
