WITH inserts AS (
    SELECT order_customer_id AS customer_id,
           order_id,
           changed_at,
           changed_at > lag(changed_at) OVER w + INTERVAL 30 MINUTE AS follows_a_gap
    FROM order_updates
    WHERE change_type = 'I' AND order_id IS NOT NULL AND order_customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY order_customer_id ORDER BY changed_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (follows_a_gap) OVER (PARTITION BY customer_id ORDER BY changed_at)
               AS gaps_so_far
    FROM inserts
)
SELECT customer_id,
       min(changed_at) AS first_at,
       max(changed_at) AS last_at,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, gaps_so_far
HAVING order_count >= 3
