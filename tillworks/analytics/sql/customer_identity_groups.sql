WITH RECURSIVE tidy AS (
    SELECT customer_id,
           lower(trim(custome_email, ' ')) AS email,
           [nullif(lower(trim(part, ' ')), '')
            FOR part IN [customer_fname, customer_lname, customer_street, customer_zipcode]] AS home
    FROM silver_customer
),
traits AS (
    SELECT customer_id, [email] AS trait FROM tidy WHERE email LIKE '%@%' AND email NOT LIKE '%.invalid'
    UNION
    SELECT customer_id, home FROM tidy WHERE list_count(home) = 4
),
reached AS (
    SELECT customer_id, customer_id AS other_id FROM tidy
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached
    JOIN traits here ON here.customer_id = other_id
    JOIN traits there USING (trait)
)
SELECT customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM reached
GROUP BY customer_id
