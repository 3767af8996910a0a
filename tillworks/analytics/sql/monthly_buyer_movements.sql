WITH active AS (
    SELECT DISTINCT order_customer_id AS buyer, date_trunc('month', order_date) AS month_start
    FROM silver_orders
),
described AS (
    SELECT month_start,
           month_start = min(month_start) OVER (PARTITION BY buyer) AS is_new,
           (buyer, month_start - INTERVAL 1 MONTH) IN (SELECT * FROM active) AS is_retained
    FROM active
),
lapses AS (
    SELECT buyer, month_start + INTERVAL 1 MONTH AS lapsed_in FROM active
    EXCEPT
    SELECT * FROM active
)
SELECT strftime(month_start, '%Y%m') AS order_month,
       count(is_new) AS buyers,
       count(*) FILTER (is_new) AS new_buyers,
       count(*) FILTER (is_retained) AS retained,
       count(*) FILTER (NOT is_new AND NOT is_retained) AS won_back,
       count(buyer) AS lapsed
FROM (SELECT * FROM described UNION ALL BY NAME SELECT buyer, lapsed_in AS month_start FROM lapses)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY month_start
