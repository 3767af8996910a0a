WITH children(child_column, parent_id) AS (
    SELECT 'order_item_order_id', order_item_order_id FROM silver_order_items
    UNION ALL SELECT 'order_item_product_id', order_item_product_id FROM silver_order_items
    UNION ALL SELECT 'order_customer_id', order_customer_id FROM silver_orders
    UNION ALL SELECT 'product_category_id', product_category_id FROM silver_products
    UNION ALL SELECT 'category_department_id', category_department_id FROM silver_categories
),
valid_parents(child_column, parent_id) AS (
    SELECT 'order_item_order_id', order_id FROM silver_orders
    UNION SELECT 'order_item_product_id', product_id FROM silver_products
    UNION SELECT 'order_customer_id', customer_id FROM silver_customer
    UNION SELECT 'product_category_id', category_id FROM silver_categories
    UNION SELECT 'category_department_id', department_id FROM silver_departments
),
all_parents(child_column, parent_id) AS (
    SELECT 'order_item_order_id', order_id FROM raw_orders
    UNION SELECT 'order_item_product_id', product_id FROM raw_products
    UNION SELECT 'order_customer_id', customer_id FROM raw_customer
    UNION SELECT 'product_category_id', category_id FROM raw_categories
    UNION SELECT 'category_department_id', department_id FROM raw_departments
)
SELECT child_column,
       parent_id,
       if(all_parents.parent_id IS NULL, 'missing', 'rejected') AS cause,
       count(*) AS child_rows
FROM children
ANTI JOIN valid_parents USING (child_column, parent_id)
LEFT JOIN all_parents USING (child_column, parent_id)
GROUP BY ALL
