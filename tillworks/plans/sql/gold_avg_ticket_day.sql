SELECT strftime(order_date, '%Y') AS "year",
       strftime(order_date, '%m') AS "month",
       strftime(order_date, '%d') AS "day",
       ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100 AS subtotal_avg
FROM order_tickets
GROUP BY ALL
