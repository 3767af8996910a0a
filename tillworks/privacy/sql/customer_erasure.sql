WITH latest AS (
    SELECT customer_id AS id, change_type
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT id AS customer_id,
       (SELECT count(*) FROM raw_customer c WHERE c.customer_id = id) AS customer_rows,
       (SELECT count(*) FROM customer_updates u WHERE u.customer_id = id) AS update_rows,
       (SELECT count(*) FROM raw_orders WHERE order_customer_id = id) AS order_rows
FROM latest
WHERE change_type = 'D'
