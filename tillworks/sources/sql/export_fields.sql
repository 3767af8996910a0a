-- The fields of each line that is not blank, as text and as each of the types they might be.
WITH all_lines AS (
    SELECT * FROM export_lines WHERE file_name NOT IN ('categories.csv', 'departments.csv')
    UNION ALL
    SELECT * FROM export_lookup_lines WHERE file_name IN ('categories.csv', 'departments.csv')
),
split AS (
    SELECT *,
           CASE file_name
               WHEN 'categories.csv'
                   THEN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
               ELSE regexp_extract_all('|' || line_text, '\|("(?:[^"\\]|\\.)*"|[^|]*)', 1)
           END AS fields
    FROM all_lines
    WHERE trim(line_text, ' ') <> ''
),
unquoted AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '') FOR f IN fields] AS texts
    FROM split
)
SELECT line_id,
       file_name,
       line_text,
       texts,
       [TRY_CAST(regexp_extract(t, '^[+-]?\d+$') AS BIGINT) FOR t IN texts] AS integers,
       [TRY_CAST(regexp_extract(t, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$') AS DOUBLE)
        FOR t IN texts] AS doubles,
       [TRY_CAST(regexp_extract(t, '^(\d{4}-\d\d-\d\d)( |$)', 1) AS DATE) FOR t IN texts] AS dates
FROM unquoted
