SELECT order_date,
       strftime(order_date, '%Y') AS "YEAR",
       strftime(order_date, '%m') AS "MONTH",
       strftime(order_date, '%d') AS "DAY",
       order_id AS ORDER_ID,
       cents / 100 AS SUBTOTAL
FROM order_tickets
