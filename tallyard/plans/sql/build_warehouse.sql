-- Row counts of the eight warehouse tables built from the feed.
SELECT 'customer' AS table_name, count(*) AS row_count FROM (SELECT customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, pet_category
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
WHERE rk = 1)
UNION ALL SELECT 'seller', count(*) FROM (SELECT seller_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code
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
WHERE rk = 1)
UNION ALL SELECT 'product', count(*) FROM (SELECT product_id, product_name, product_category, product_price, product_quantity, product_weight, product_color, product_size, product_brand, product_material, product_description, product_rating, product_reviews, pet_category, product_release_date, product_expiry_date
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
WHERE rk = 1)
UNION ALL SELECT 'store', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM (SELECT DISTINCT substr(store_name, 1, 100) AS store_name, substr(store_location, 1, 200) AS store_location, substr(store_city, 1, 50) AS store_city, substr(store_state, 1, 10) AS store_state, substr(store_country, 1, 100) AS store_country, substr(store_phone, 1, 20) AS store_phone, substr(store_email, 1, 100) AS store_email FROM pet_feed))
UNION ALL SELECT 'supplier', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS BIGINT) AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
FROM (SELECT DISTINCT substr(supplier_name, 1, 100) AS supplier_name, substr(supplier_contact, 1, 50) AS supplier_contact, substr(supplier_email, 1, 100) AS supplier_email, substr(supplier_phone, 1, 20) AS supplier_phone, substr(supplier_address, 1, 50) AS supplier_address, substr(supplier_city, 1, 50) AS supplier_city, substr(supplier_country, 1, 100) AS supplier_country FROM pet_feed))
UNION ALL SELECT 'sale', count(*) FROM pet_feed
UNION ALL SELECT 'seller_store', count(*) FROM (WITH st AS (
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM (SELECT DISTINCT substr(store_name, 1, 100) AS store_name, substr(store_location, 1, 200) AS store_location, substr(store_city, 1, 50) AS store_city, substr(store_state, 1, 10) AS store_state, substr(store_country, 1, 100) AS store_country, substr(store_phone, 1, 20) AS store_phone, substr(store_email, 1, 100) AS store_email FROM pet_feed)
), p AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END AS seller_id, substr(store_phone, 1, 20) AS phone
  FROM pet_feed
)
SELECT DISTINCT p.seller_id, st.store_id
FROM p JOIN st ON st.store_phone = p.phone
WHERE p.seller_id IS NOT NULL)
UNION ALL SELECT 'supplier_store', count(*) FROM (WITH st AS (
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM (SELECT DISTINCT substr(store_name, 1, 100) AS store_name, substr(store_location, 1, 200) AS store_location, substr(store_city, 1, 50) AS store_city, substr(store_state, 1, 10) AS store_state, substr(store_country, 1, 100) AS store_country, substr(store_phone, 1, 20) AS store_phone, substr(store_email, 1, 100) AS store_email FROM pet_feed)
), sp AS (
SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS BIGINT) AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
FROM (SELECT DISTINCT substr(supplier_name, 1, 100) AS supplier_name, substr(supplier_contact, 1, 50) AS supplier_contact, substr(supplier_email, 1, 100) AS supplier_email, substr(supplier_phone, 1, 20) AS supplier_phone, substr(supplier_address, 1, 50) AS supplier_address, substr(supplier_city, 1, 50) AS supplier_city, substr(supplier_country, 1, 100) AS supplier_country FROM pet_feed)
), p AS (
  SELECT DISTINCT substr(supplier_phone, 1, 20) AS supplier_phone, substr(store_phone, 1, 20) AS store_phone
  FROM pet_feed WHERE supplier_phone IS NOT NULL AND store_phone IS NOT NULL
)
SELECT DISTINCT sp.supplier_id, st.store_id
FROM p JOIN sp ON sp.supplier_phone = p.supplier_phone JOIN st ON st.store_phone = p.store_phone)
