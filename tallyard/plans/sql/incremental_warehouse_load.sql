-- Customers after applying every file in name order: each id keeps its first delivered line.
SELECT customer_id, src_file AS first_file, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, pet_category
FROM (
  SELECT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id, src_file, CAST(id AS BIGINT) AS line_no,
         substr(customer_first_name, 1, 50) AS customer_first_name,
         substr(customer_last_name, 1, 50) AS customer_last_name,
         CASE WHEN regexp_full_match(trim(customer_age), '[+-]?[0-9]+') THEN try_cast(trim(customer_age) AS INTEGER) END AS customer_age,
         substr(customer_email, 1, 100) AS customer_email,
         substr(customer_country, 1, 100) AS customer_country,
         substr(customer_postal_code, 1, 50) AS customer_postal_code,
         substr(customer_pet_type, 1, 20) AS customer_pet_type,
         substr(customer_pet_name, 1, 100) AS customer_pet_name,
         substr(customer_pet_breed, 1, 100) AS customer_pet_breed,
         substr(pet_category, 1, 50) AS pet_category,
         row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END ORDER BY src_file, CAST(id AS BIGINT)) AS rk
  FROM pet_feed
  WHERE CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END IS NOT NULL AND TRUE
)
WHERE rk = 1
