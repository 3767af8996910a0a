SELECT integers[1] AS department_id,
       texts[2] AS department_name
FROM export_fields
WHERE file_name = 'departments.csv'
