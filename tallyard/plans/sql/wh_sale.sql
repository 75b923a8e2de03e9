-- Warehouse sales: every feed line, numbered in delivery order.
SELECT CAST(row_number() OVER (ORDER BY src_file, CAST(id AS BIGINT)) AS BIGINT) AS sale_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS sale_date, CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
       CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END AS seller_id, CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id,
       CASE WHEN regexp_full_match(trim(sale_quantity), '[0-9]+') THEN try_cast(trim(sale_quantity) AS INTEGER) END AS sale_quantity, CASE WHEN regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(sale_total_price) AS DECIMAL(10,2)) END AS sale_total_price
FROM pet_feed
