WITH least_orders AS (SELECT DISTINCT ON (order_id) * FROM silver_orders ORDER BY ALL),
least_customers AS (SELECT DISTINCT ON (customer_id) * FROM silver_customer ORDER BY ALL),
least_products AS (SELECT DISTINCT ON (product_id) * FROM silver_products ORDER BY ALL),
least_categories AS (SELECT DISTINCT ON (category_id) * FROM raw_categories ORDER BY ALL),
least_departments AS (SELECT DISTINCT ON (department_id) * FROM silver_departments ORDER BY ALL)
SELECT order_item_id,
       order_item_order_id,
       order_item_product_id,
       order_item_quantity,
       order_item_subtotal,
       coalesce(strftime(order_date, '%Y%m%d')::INT, -1) AS date_key,
       coalesce(customer_id - (customer_id < 0)::INT, -1) AS customer_key,
       coalesce(product_id - (product_id < 0)::INT, -1) AS product_key,
       order_date AS calendar_date,
       customer_id,
       customer_city,
       customer_state,
       product_id,
       product_name,
       category_name,
       department_name
FROM silver_order_items
LEFT JOIN least_orders ON order_id = order_item_order_id
LEFT JOIN least_customers ON customer_id = order_customer_id
LEFT JOIN least_products ON product_id = order_item_product_id
LEFT JOIN least_categories ON category_id = product_category_id
LEFT JOIN least_departments ON department_id = category_department_id
