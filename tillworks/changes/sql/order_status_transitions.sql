WITH updates AS (
    SELECT DISTINCT order_id, changed_at, update_id, upper(trim(order_status, ' ')) AS status
    FROM order_updates
    WHERE change_type <> 'D' AND order_id IS NOT NULL AND order_status IS NOT NULL
),
entered AS (
    SELECT *
    FROM updates
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id)
),
steps AS (
    SELECT order_id,
           lag(status) OVER w AS from_status,
           status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 1e6 AS duration
    FROM entered
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT from_status,
       to_status,
       count(*) AS transitions,
       count(DISTINCT order_id) AS order_count,
       avg(duration) AS mean_seconds,
       max(duration) AS max_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
