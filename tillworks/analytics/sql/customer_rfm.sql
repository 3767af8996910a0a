WITH buyers AS (
    SELECT order_customer_id AS customer_id,
           (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count,
           round(sum(amount), 2)::DOUBLE AS revenue
    FROM order_lines
    WHERE order_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
