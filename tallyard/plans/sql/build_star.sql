-- Row counts of the six star tables built from the feed.
WITH fact AS (
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN try_cast(trim(id) AS INTEGER) END AS transaction_id, CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
         CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id, CASE WHEN regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(sale_total_price) AS DOUBLE) END AS revenue,
         CASE WHEN regexp_full_match(trim(sale_quantity), '[+-]?[0-9]+') THEN try_cast(trim(sale_quantity) AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_rating) AS DOUBLE) END AS review_rating,
         store_name, store_city, store_country, supplier_name, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d
  FROM pet_feed
), st AS (
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST,
                                      store_country NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_city, store_country
FROM (SELECT DISTINCT store_name, store_city, store_country FROM pet_feed)
), sp AS (
SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_email NULLS FIRST, supplier_country NULLS FIRST, supplier_city NULLS FIRST, supplier_address NULLS FIRST, supplier_phone NULLS FIRST) AS BIGINT)
         AS supplier_id,
       supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone
FROM (SELECT DISTINCT supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone FROM pet_feed)
), dd AS (
SELECT CAST(row_number() OVER (ORDER BY full_date NULLS FIRST, sale_date NULLS FIRST) AS BIGINT)
         AS date_id,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day
FROM (SELECT DISTINCT sale_date, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS full_date FROM pet_feed)
)
SELECT l.transaction_id, l.customer_id, l.product_id, st.store_id, sp.supplier_id, dd.date_id,
       l.revenue, l.quantity, l.review_rating
FROM lines l
LEFT JOIN st ON l.store_name = st.store_name AND l.store_city = st.store_city
            AND l.store_country = st.store_country
LEFT JOIN sp ON l.supplier_name = sp.supplier_name
LEFT JOIN dd ON l.d = dd.full_date
)
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
       customer_first_name, customer_last_name, customer_country
FROM pet_feed)
UNION ALL SELECT 'dim_product', count(*) FROM (SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id,
       product_name, product_category, CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_rating) AS DOUBLE) END AS product_rating,
       CASE WHEN regexp_full_match(trim(product_reviews), '[+-]?[0-9]+') THEN try_cast(trim(product_reviews) AS INTEGER) END AS product_reviews
FROM pet_feed)
UNION ALL SELECT 'dim_store', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST,
                                      store_country NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_city, store_country
FROM (SELECT DISTINCT store_name, store_city, store_country FROM pet_feed))
UNION ALL SELECT 'dim_date', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY full_date NULLS FIRST, sale_date NULLS FIRST) AS BIGINT)
         AS date_id,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day
FROM (SELECT DISTINCT sale_date, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS full_date FROM pet_feed))
UNION ALL SELECT 'dim_supplier', count(*) FROM (SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_email NULLS FIRST, supplier_country NULLS FIRST, supplier_city NULLS FIRST, supplier_address NULLS FIRST, supplier_phone NULLS FIRST) AS BIGINT)
         AS supplier_id,
       supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone
FROM (SELECT DISTINCT supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone FROM pet_feed))
UNION ALL SELECT 'fact_sales', count(*) FROM fact
