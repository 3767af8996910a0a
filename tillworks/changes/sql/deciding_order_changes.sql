SELECT *
FROM order_updates
WHERE order_id IS NOT NULL
  AND (change_type = 'D' OR order_date IS NOT NULL AND order_customer_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
