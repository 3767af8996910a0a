SELECT date_trunc('hour', changed_at) AS hour_start,
       upper(trim(order_status, ' ')) AS order_status,
       count(DISTINCT update_id) AS update_count
FROM order_updates
WHERE change_type <> 'D' AND order_id IS NOT NULL AND received_at <= changed_at + INTERVAL 24 HOUR
GROUP BY ALL
