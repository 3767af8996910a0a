WITH updates AS (
    SELECT *, (customer_street, customer_city, customer_state, customer_zipcode) AS address
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT *
    FROM updates
    WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY change_type = 'D'
         OR lag(change_type, 1, 'D') OVER w = 'D'
         OR address IS DISTINCT FROM lag(address) OVER w
)
SELECT customer_id,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current,
       customer_street,
       customer_city,
       customer_state,
       customer_zipcode
FROM turns
QUALIFY change_type <> 'D'
