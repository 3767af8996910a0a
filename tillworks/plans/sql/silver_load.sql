SELECT *, if(table_name = 'categories', bronze_rows, valid_rows) AS lake_rows
FROM (
    VALUES ('categories',
            (SELECT count(*) FROM raw_categories), (SELECT count(*) FROM silver_categories)),
           ('customer',
            (SELECT count(*) FROM raw_customer), (SELECT count(*) FROM silver_customer)),
           ('departments',
            (SELECT count(*) FROM raw_departments), (SELECT count(*) FROM silver_departments)),
           ('order_items',
            (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM silver_order_items)),
           ('orders',
            (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM silver_orders)),
           ('products',
            (SELECT count(*) FROM raw_products), (SELECT count(*) FROM silver_products))
) AS counts(table_name, bronze_rows, valid_rows)
