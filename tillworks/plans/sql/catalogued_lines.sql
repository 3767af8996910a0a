-- DuckDB would upper-case the sharp s to a single letter.
SELECT *, upper(replace(category_name, 'ß', 'SS')) AS upper_category_name
FROM order_lines
JOIN silver_products ON product_id = order_item_product_id
JOIN raw_categories ON category_id = product_category_id
