SELECT order_item_id,
       order_id,
       order_date,
       strftime(order_date, '%Y%m') AS order_month,
       order_status,
       order_customer_id,
       customer_fname || coalesce(' ' || customer_lname, '') AS full_name,
       product_id,
       product_name,
       category_name,
       department_name,
       order_item_quantity,
       order_item_subtotal
FROM catalogued_lines
LEFT JOIN silver_customer ON customer_id = order_customer_id
LEFT JOIN silver_departments ON department_id = category_department_id
