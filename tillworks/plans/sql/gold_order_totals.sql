SELECT order_id, round(amount, 2)::DOUBLE AS order_total
FROM order_totals
