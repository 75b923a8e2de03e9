-- Row counts of the strict star: one row per id, per day and per feed line.
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+')
              THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
         CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+')
              THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS day
  FROM pet_feed
)
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count FROM typed
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM typed
UNION ALL SELECT 'dim_store', count(*) FROM (SELECT DISTINCT store_name, store_city, store_country FROM pet_feed)
UNION ALL SELECT 'dim_date', count(DISTINCT day) FROM typed
UNION ALL SELECT 'dim_supplier', count(*) FROM (SELECT DISTINCT supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone FROM pet_feed)
UNION ALL SELECT 'fact_sales', count(*) FROM pet_feed
