SELECT year(order_date)::INT AS "YEAR",
       quarter(order_date)::INT AS TRIMESTER,
       upper(replace(category_name, 'ß', 'SS')) AS CATEGORY_NAME,
       round(sum(order_item_subtotal::DECIMAL(19, 6)), 2)::DOUBLE AS TOTAL
FROM silver_order_items
JOIN orders_upsert ON order_id = order_item_order_id
JOIN silver_products ON product_id = order_item_product_id
JOIN raw_categories ON category_id = product_category_id
GROUP BY ALL
