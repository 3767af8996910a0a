WITH ids(table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'categories', category_id, count(*), count(DISTINCT t)
    FROM raw_categories t GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id, count(*), count(DISTINCT t)
    FROM raw_customer t GROUP BY ALL
    UNION ALL
    SELECT 'departments', department_id, count(*), count(DISTINCT t)
    FROM raw_departments t GROUP BY ALL
    UNION ALL
    SELECT 'order_items', order_item_id, count(*), count(DISTINCT t)
    FROM raw_order_items t GROUP BY ALL
    UNION ALL
    SELECT 'orders', order_id, count(*), count(DISTINCT t)
    FROM raw_orders t GROUP BY ALL
    UNION ALL
    SELECT 'products', product_id, count(*), count(DISTINCT t)
    FROM raw_products t GROUP BY ALL
)
SELECT *
FROM ids
WHERE key_value IS NOT NULL AND row_count > 1
