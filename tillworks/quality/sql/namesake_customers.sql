WITH accounts AS (
    SELECT concat_ws(' ', customer_fname, customer_lname) AS full_name, customer_id, count(*) AS n
    FROM silver_orders
    JOIN silver_customer ON customer_id = order_customer_id
    GROUP BY ALL
)
SELECT full_name,
       count(*) AS accounts,
       sum(n)::BIGINT AS order_rows,
       first(customer_id ORDER BY n DESC, customer_id) AS top_customer_id,
       max(n) AS top_account_rows
FROM accounts
GROUP BY full_name
HAVING count(*) > 1
