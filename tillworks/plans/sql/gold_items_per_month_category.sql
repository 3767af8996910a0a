SELECT strftime(order_date, '%Y%m') AS PERIOD,
       upper_category_name AS CATEGORY_NAME,
       sum(order_item_quantity)::BIGINT AS Q_ITEM
FROM catalogued_lines
GROUP BY ALL
