WITH states AS (
    SELECT product_id, changed_at, arg_max(product_price, update_id) AS list_price
    FROM price_updates
    WHERE product_id IS NOT NULL AND product_price > 0
    GROUP BY ALL
),
turns AS (
    SELECT *
    FROM states
    QUALIFY list_price IS DISTINCT FROM
        lag(list_price) OVER (PARTITION BY product_id ORDER BY changed_at)
)
SELECT product_id,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current,
       list_price
FROM turns
