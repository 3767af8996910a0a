WITH cells AS (
    SELECT 'categories' AS table_name, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_categories)
    UNION ALL
    SELECT 'customer', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_customer)
    UNION ALL
    SELECT 'departments', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_departments)
    UNION ALL
    SELECT 'order_items', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_order_items)
    UNION ALL
    SELECT 'orders', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_orders)
    UNION ALL
    SELECT 'products', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_products)
)
SELECT table_name,
       count(cells) AS row_count,
       count(cells) - count(cells[1]) AS null_id_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM unnest(['categories', 'customer', 'departments', 'order_items', 'orders', 'products'])
     AS entities(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY ALL
