SELECT order_id, order_date, CAST(round(sum(amount), 2) * 100 AS BIGINT) AS cents
FROM catalogued_lines
GROUP BY ALL
