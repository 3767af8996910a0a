WITH deliveries AS (
    SELECT 'order_updates' AS feed, update_id, changed_at, received_at FROM order_updates
    UNION ALL
    SELECT 'customer_updates', update_id, changed_at, received_at FROM customer_updates
    UNION ALL
    SELECT 'price_updates', update_id, changed_at, received_at FROM price_updates
),
delayed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS seconds
    FROM deliveries
)
SELECT feed,
       received_at::DATE AS received_date,
       count(DISTINCT update_id) AS changes,
       count(*) - count(DISTINCT update_id) AS repeated_deliveries,
       count(DISTINCT update_id) FILTER (seconds > 3600) AS over_an_hour,
       count(DISTINCT update_id) FILTER (seconds > 86400) AS over_a_day,
       max(seconds) AS max_delay_seconds
FROM delayed
GROUP BY ALL
