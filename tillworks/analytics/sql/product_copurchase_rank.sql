WITH RECURSIVE edges AS (
    SELECT product_a AS giver, product_b AS taker, pair_baskets FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a, pair_baskets FROM products_bought_together
),
shares AS (
    SELECT giver, taker, pair_baskets / sum(pair_baskets) OVER (PARTITION BY giver) AS part
    FROM edges
),
steps AS (
    SELECT 0 AS step, taker AS product_id, count(*) AS neighbours, 1 / count(*) OVER () AS score
    FROM edges
    GROUP BY taker
    UNION ALL
    SELECT step + 1, taker, count(*), 0.15 / count(*) OVER () + 0.85 * sum(score * part)
    FROM steps JOIN shares ON giver = product_id
    WHERE step < 20
    GROUP BY step, taker
)
SELECT product_id, neighbours, score
FROM steps
WHERE step = 20
