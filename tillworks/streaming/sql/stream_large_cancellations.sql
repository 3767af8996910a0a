SELECT DISTINCT update_id,
       order_id,
       order_customer_id,
       changed_at,
       round(amount, 2)::DOUBLE AS order_total
FROM order_updates
JOIN order_totals USING (order_id)
WHERE change_type <> 'D'
  AND order_date IS NOT NULL
  AND order_customer_id IS NOT NULL
  AND order_status = 'CANCELED'
  AND order_total > 1000
