SELECT *
FROM raw_departments
WHERE department_id IS NOT NULL AND department_name IS NOT NULL
