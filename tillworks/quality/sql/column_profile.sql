-- Every cell as text. An empty table has no cells, and so is missing here.
WITH cells AS (
    SELECT 'categories' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_categories)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customer)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'departments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_departments)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT *, NOT regexp_matches(column_name, '_(id|date|quantity|subtotal|price)$') AS is_text
    FROM cells
),
tallies AS (
    SELECT table_name,
           column_name,
           is_text,
           if(NOT is_text AND cell = '-0.0', '0.0', cell) AS content,
           count(*) AS n
    FROM typed
    GROUP BY ALL
)
SELECT table_name,
       column_name,
       sum(n)::BIGINT AS row_count,
       sum(if(content IS NULL, n, 0))::BIGINT AS null_count,
       count(content) AS distinct_count,
       max(if(content IS NULL, 0, n)) AS top_value_rows,
       (max(length(content)) FILTER (is_text))::INT AS max_length
FROM tallies
GROUP BY ALL
