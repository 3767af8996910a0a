SELECT *
FROM raw_customer
WHERE customer_id IS NOT NULL
  AND customer_fname IS NOT NULL
  AND custome_email IS NOT NULL
  AND customer_password IS NOT NULL
