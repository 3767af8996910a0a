SELECT *
FROM raw_categories
WHERE category_id IS NOT NULL AND category_department_id IS NOT NULL AND category_name IS NOT NULL
