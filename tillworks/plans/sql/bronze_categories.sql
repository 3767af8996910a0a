SELECT integers[1] AS category_id,
       integers[2] AS category_department_id,
       texts[3] AS category_name
FROM export_fields
WHERE file_name = 'categories.csv'
