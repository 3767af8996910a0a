SELECT strftime(order_date, '%Y') AS "YEAR",
       strftime(order_date, '%m') AS "MONTH",
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS TOTAL_AVG
FROM order_tickets
GROUP BY ALL
