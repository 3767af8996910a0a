WITH RECURSIVE members AS (
    SELECT DISTINCT order_item_order_id AS basket,
           product_category_id AS category,
           count(DISTINCT order_item_order_id) OVER () AS all_baskets
    FROM silver_order_items JOIN silver_products ON product_id = order_item_product_id
),
contained AS (
    SELECT DISTINCT basket, []::BIGINT[] AS ids FROM members
    UNION ALL
    SELECT basket, list_append(ids, category)
    FROM contained JOIN members USING (basket)
    WHERE ids = [] OR category > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, category) >= greatest(10, all_baskets / 500)
)
SELECT array_to_string(ids, ',') AS category_ids,
       len(ids)::INT AS set_size,
       count(*) AS baskets,
       count(*) / (SELECT max(all_baskets) FROM members) AS support
FROM contained
WHERE ids <> []
GROUP BY ids
