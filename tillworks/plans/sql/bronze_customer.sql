SELECT integers[1] AS customer_id,
       texts[2] AS customer_fname,
       texts[3] AS customer_lname,
       texts[4] AS custome_email,
       texts[5] AS customer_password,
       texts[6] AS customer_street,
       texts[7] AS customer_city,
       texts[8] AS customer_state,
       texts[9] AS customer_zipcode
FROM export_fields
WHERE file_name = 'customer.csv'
