WITH days AS (
    SELECT DISTINCT changed_at::DATE AS as_of_date FROM order_updates
),
deciding AS (
    SELECT *
    FROM days JOIN order_updates ON changed_at::DATE <= as_of_date
    WHERE order_id IS NOT NULL
      AND (change_type = 'D' OR order_date IS NOT NULL AND order_customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
book AS (
    SELECT as_of_date, order_id, upper(trim(order_status, ' ')) AS order_status
    FROM (SELECT * FROM days CROSS JOIN silver_orders) ANTI JOIN deciding USING (as_of_date, order_id)
    UNION
    SELECT as_of_date, order_id, upper(trim(order_status, ' ')) FROM deciding WHERE change_type <> 'D'
)
SELECT as_of_date,
       order_status,
       count(*) AS order_count,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS order_value
FROM book LEFT JOIN order_totals USING (order_id)
GROUP BY ALL
