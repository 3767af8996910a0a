SELECT strftime(order_date, '%Y') AS "YEAR",
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS TOTAL_AVG
FROM order_tickets
GROUP BY ALL
