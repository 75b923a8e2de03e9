-- Warehouse sellers: one typed row per numeric id, from its first delivered line.
SELECT seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
FROM (
  SELECT CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END AS seller_id, src_file, CAST(id AS BIGINT) AS line_no,
         substr(seller_first_name, 1, 50) AS seller_first_name,
         substr(seller_last_name, 1, 50) AS seller_last_name,
         substr(seller_email, 1, 100) AS seller_email,
         substr(seller_country, 1, 100) AS seller_country,
         substr(seller_postal_code, 1, 50) AS seller_postal_code,
         row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END ORDER BY src_file, CAST(id AS BIGINT)) AS rk
  FROM pet_feed
  WHERE CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END IS NOT NULL AND TRUE
)
WHERE rk = 1
