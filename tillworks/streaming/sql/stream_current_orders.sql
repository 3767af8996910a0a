SELECT order_id, order_date, order_customer_id, order_status, changed_at, update_id
FROM deciding_order_changes
WHERE change_type <> 'D'
