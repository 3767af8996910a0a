SELECT integers[1] AS order_id,
       dates[2] AS order_date,
       integers[3] AS order_customer_id,
       texts[4] AS order_status
FROM export_fields
WHERE file_name = 'orders.csv'
