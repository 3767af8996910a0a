WITH lines AS (
    SELECT *, coalesce(upper(trim(order_status, ' ')), '') AS status
    FROM catalogued_lines
)
SELECT year(order_date)::INT AS order_year,
       quarter(order_date)::INT AS order_quarter,
       upper_category_name AS category_name,
       round(sum(amount), 2)::DOUBLE AS gross,
       round(sum(if(status IN ('CANCELED', 'CANCELLED'), amount, 0)), 2)::DOUBLE AS canceled,
       round(sum(if(status = 'RETURNED', amount, 0)), 2)::DOUBLE AS returned,
       round(sum(if(status IN ('CANCELED', 'CANCELLED', 'RETURNED'), 0, amount)), 2)::DOUBLE AS net
FROM lines
GROUP BY ALL
