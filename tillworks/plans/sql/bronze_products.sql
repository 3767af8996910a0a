SELECT integers[1] AS product_id,
       integers[2] AS product_category_id,
       texts[3] AS product_name,
       texts[4] AS product_description,
       doubles[5] AS product_price,
       texts[6] AS product_image
FROM export_fields
WHERE file_name = 'products.csv'
