-- Customers of the last file added to a table built from the earlier files.
WITH target AS (
SELECT customer_id, customer_first_name, customer_last_name, customer_country
FROM (
  SELECT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id, src_file, CAST(id AS BIGINT) AS line_no,
         substr(customer_first_name, 1, 50) AS customer_first_name,
         substr(customer_last_name, 1, 50) AS customer_last_name,
         substr(customer_country, 1, 100) AS customer_country,
         row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END ORDER BY src_file, CAST(id AS BIGINT)) AS rk
  FROM pet_feed
  WHERE CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END IS NOT NULL AND src_file <> (SELECT max(src_file) FROM pet_feed)
)
WHERE rk = 1
), incoming AS (
SELECT customer_id, customer_first_name, customer_last_name, customer_country
FROM (
  SELECT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id, src_file, CAST(id AS BIGINT) AS line_no,
         substr(customer_first_name, 1, 50) AS customer_first_name,
         substr(customer_last_name, 1, 50) AS customer_last_name,
         substr(customer_country, 1, 100) AS customer_country,
         row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END ORDER BY src_file, CAST(id AS BIGINT)) AS rk
  FROM pet_feed
  WHERE CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END IS NOT NULL AND src_file = (SELECT max(src_file) FROM pet_feed)
)
WHERE rk = 1
)
SELECT * FROM target
UNION ALL
SELECT * FROM incoming WHERE customer_id NOT IN (SELECT customer_id FROM target)
