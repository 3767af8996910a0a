WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets
    FROM (
        SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS item
        FROM silver_order_items
    )
)
SELECT a.item AS product_a,
       b.item AS product_b,
       count(*) AS pair_baskets,
       a.baskets AS baskets_a,
       b.baskets AS baskets_b,
       pair_baskets / baskets_a AS confidence,
       pair_baskets * (SELECT count(DISTINCT basket) FROM members) / (baskets_a * baskets_b) AS lift
FROM members a
JOIN members b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING pair_baskets >= 3
