SELECT year(order_date)::INT AS "YEAR",
       quarter(order_date)::INT AS TRIMESTER,
       upper_category_name AS CATEGORY_NAME,
       round(sum(amount), 2)::DOUBLE AS TOTAL
FROM catalogued_lines
GROUP BY ALL
