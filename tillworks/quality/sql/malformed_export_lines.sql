WITH headers(file_name, header) AS (
    VALUES ('customer.csv',
            'customer_id|customer_fname|customer_lname|custome_email|customer_password|'
            || 'customer_street|customer_city|customer_state|customer_zipcode'),
           ('products.csv',
            'product_id|product_category_id|product_name|product_description|product_price|'
            || 'product_image'),
           ('orders.csv', 'order_id|order_date|order_customer_id|order_status'),
           ('order_items.csv',
            'order_item_id|order_item_order_id|order_item_product_id|order_item_quantity|'
            || 'order_item_subtotal|order_item_product_price')
),
examined AS (
    SELECT *,
           [name FOR name, i IN string_split(header, '|')
            IF texts[i] IS NOT NULL AND CASE
                WHEN suffix(name, '_id') THEN integers[i] IS NULL
                WHEN suffix(name, '_quantity') THEN TRY_CAST(integers[i] AS INT) IS NULL
                WHEN suffix(name, '_price') OR suffix(name, '_subtotal') THEN doubles[i] IS NULL
                WHEN suffix(name, '_date') THEN dates[i] IS NULL
            END] AS bad_columns
    FROM export_fields
    JOIN headers USING (file_name)
)
SELECT line_id,
       file_name,
       CASE
           WHEN line_text = header THEN 'header'
           WHEN len(texts) < len(string_split(header, '|')) THEN 'too_few_fields'
           WHEN len(texts) > len(string_split(header, '|')) THEN 'too_many_fields'
           WHEN len(bad_columns) > 0 THEN 'bad_value'
       END AS reason,
       len(texts)::INT AS field_count,
       if(reason = 'bad_value', bad_columns[1], NULL) AS bad_column
FROM examined
WHERE reason IS NOT NULL
