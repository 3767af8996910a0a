SELECT *
FROM raw_products
WHERE product_id IS NOT NULL
  AND product_category_id IS NOT NULL
  AND product_name IS NOT NULL
  AND product_price > 0
