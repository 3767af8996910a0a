-- For each table, its checked columns and, for each of its rows, which of them fail.
WITH checks(table_name, checked) AS (
    VALUES ('categories', ['category_id', 'category_department_id', 'category_name']),
           ('customer', ['customer_id', 'customer_fname', 'custome_email', 'customer_password']),
           ('departments', ['department_id', 'department_name']),
           ('order_items', ['order_item_id', 'order_item_order_id', 'order_item_product_id',
                            'order_item_quantity', 'order_item_subtotal',
                            'order_item_product_price']),
           ('orders', ['order_id', 'order_date', 'order_customer_id']),
           ('products', ['product_id', 'product_category_id', 'product_name', 'product_price'])
),
verdicts(table_name, fails) AS (
    SELECT 'categories',
           [category_id IS NULL, category_department_id IS NULL, category_name IS NULL]
    FROM raw_categories
    UNION ALL
    SELECT 'customer',
           [customer_id IS NULL, customer_fname IS NULL, custome_email IS NULL,
            customer_password IS NULL]
    FROM raw_customer
    UNION ALL
    SELECT 'departments', [department_id IS NULL, department_name IS NULL]
    FROM raw_departments
    UNION ALL
    SELECT 'order_items',
           [order_item_id IS NULL, order_item_order_id IS NULL, order_item_product_id IS NULL,
            coalesce(order_item_quantity, 0) <= 0, coalesce(order_item_subtotal, 0) <= 0,
            coalesce(order_item_product_price, 0) <= 0]
    FROM raw_order_items
    UNION ALL
    SELECT 'orders', [order_id IS NULL, order_date IS NULL, order_customer_id IS NULL]
    FROM raw_orders
    UNION ALL
    SELECT 'products',
           [product_id IS NULL, product_category_id IS NULL, product_name IS NULL,
            coalesce(product_price, 0) <= 0]
    FROM raw_products
)
SELECT table_name,
       column_name,
       if(regexp_matches(column_name, '(quantity|subtotal|price)$'), 'positive', 'not_null')
           AS rule_name,
       count(fails) AS total_rows,
       count(*) FILTER (fails[i]) AS failed_rows,
       count(*) FILTER (fails[i] AND list_sum(fails::INT[]) = 1) AS sole_failures
FROM (
    SELECT table_name, unnest(checked) AS column_name, generate_subscripts(checked, 1) AS i
    FROM checks
)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name, column_name
