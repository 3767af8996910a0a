WITH reasons AS (
    SELECT 'order_items' AS table_name, failed_columns
    FROM quarantine_order_items
    UNION ALL
    SELECT 'categories',
           concat_ws(',', if(category_id IS NULL, 'category_id', NULL),
                          if(category_department_id IS NULL, 'category_department_id', NULL),
                          if(category_name IS NULL, 'category_name', NULL))
    FROM raw_categories
    UNION ALL
    SELECT 'customer',
           concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
                          if(customer_fname IS NULL, 'customer_fname', NULL),
                          if(custome_email IS NULL, 'custome_email', NULL),
                          if(customer_password IS NULL, 'customer_password', NULL))
    FROM raw_customer
    UNION ALL
    SELECT 'departments',
           concat_ws(',', if(department_id IS NULL, 'department_id', NULL),
                          if(department_name IS NULL, 'department_name', NULL))
    FROM raw_departments
    UNION ALL
    SELECT 'orders',
           concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                          if(order_date IS NULL, 'order_date', NULL),
                          if(order_customer_id IS NULL, 'order_customer_id', NULL))
    FROM raw_orders
    UNION ALL
    SELECT 'products',
           concat_ws(',', if(product_id IS NULL, 'product_id', NULL),
                          if(product_category_id IS NULL, 'product_category_id', NULL),
                          if(product_name IS NULL, 'product_name', NULL),
                          if(product_price > 0, NULL, 'product_price'))
    FROM raw_products
)
SELECT table_name, failed_columns, count(*) AS rejected_rows
FROM reasons
WHERE failed_columns <> ''
GROUP BY ALL
