SELECT *, count(*) OVER (PARTITION BY order_item_id) > 1 AS has_conflict
FROM (SELECT *, count(*) AS copies FROM silver_order_items GROUP BY ALL)
