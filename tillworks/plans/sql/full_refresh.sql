SELECT 'bronze' AS layer, table_name, bronze_rows AS row_count, NULL::DOUBLE AS control_total
FROM silver_load
UNION ALL
SELECT 'silver', table_name, lake_rows, NULL FROM silver_load
UNION ALL
SELECT 'gold', * FROM gold_load
