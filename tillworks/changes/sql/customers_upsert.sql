WITH deciding AS (
    SELECT *
    FROM customer_updates
    WHERE customer_id IS NOT NULL
      AND (change_type = 'D' OR customer_fname || custome_email || customer_password IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *
FROM silver_customer
WHERE customer_id NOT IN (SELECT customer_id FROM deciding)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, received_at, change_type)
FROM deciding
WHERE change_type <> 'D'
