-- Exact warehouse revenue per product category.
WITH s AS (
SELECT CAST(row_number() OVER (ORDER BY src_file, CAST(id AS BIGINT)) AS BIGINT) AS sale_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date, CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
       CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END AS seller_id, CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id,
       CASE WHEN regexp_full_match(trim(sale_quantity), '[+-]?[0-9]+') THEN try_cast(trim(sale_quantity) AS INTEGER) END AS sale_quantity, CASE WHEN regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(sale_total_price) AS DECIMAL(10,2)) END AS sale_total_price
FROM pet_feed
), p AS (
SELECT product_id, product_name, product_category, product_price, product_quantity, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, pet_category, product_release_date, product_expiry_date
FROM (
  SELECT CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id, src_file, CAST(id AS BIGINT) AS line_no,
         substr(product_name, 1, 100) AS product_name,
         substr(product_category, 1, 50) AS product_category,
         CASE WHEN regexp_full_match(trim(product_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_price) AS DECIMAL(10,2)) END AS product_price,
         CASE WHEN regexp_full_match(trim(product_quantity), '[+-]?[0-9]+') THEN try_cast(trim(product_quantity) AS INTEGER) END AS product_quantity,
         CASE WHEN regexp_full_match(trim(product_weight), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_weight) AS DECIMAL(6,2)) END AS product_weight,
         substr(product_color, 1, 20) AS product_color,
         substr(product_size, 1, 20) AS product_size,
         substr(product_brand, 1, 50) AS product_brand,
         substr(product_material, 1, 50) AS product_material,
         product_description AS product_description,
         CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_rating) AS DECIMAL(3,1)) END AS product_rating,
         CASE WHEN regexp_full_match(trim(product_reviews), '[+-]?[0-9]+') THEN try_cast(trim(product_reviews) AS INTEGER) END AS product_reviews,
         substr(pet_category, 1, 50) AS pet_category,
         CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
         CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
         row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END ORDER BY src_file, CAST(id AS BIGINT)) AS rk
  FROM pet_feed
  WHERE CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END IS NOT NULL AND TRUE
)
WHERE rk = 1
)
SELECT p.product_category, CAST(sum(s.sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM s JOIN p ON s.product_id = p.product_id
GROUP BY p.product_category
ORDER BY total_revenue DESC NULLS LAST, p.product_category
