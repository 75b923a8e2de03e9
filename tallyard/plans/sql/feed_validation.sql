-- One row per feed line and broken loading rule.
SELECT src_file, id, 'bad_date' AS rule, sale_date AS value FROM pet_feed
WHERE sale_date IS NOT NULL
  AND (NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(sale_date, '%m/%d/%Y') IS NULL)
UNION ALL
SELECT src_file, id, 'missing_date', sale_date FROM pet_feed WHERE sale_date IS NULL
UNION ALL
SELECT src_file, id, 'bad_quantity', sale_quantity FROM pet_feed
WHERE sale_quantity IS NOT NULL AND NOT regexp_full_match(trim(sale_quantity), '[0-9]+')
UNION ALL
SELECT src_file, id, 'bad_total', sale_total_price FROM pet_feed
WHERE sale_total_price IS NULL
   OR NOT regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
UNION ALL
SELECT src_file, id, 'missing_customer', sale_customer_id FROM pet_feed
WHERE sale_customer_id IS NULL OR NOT regexp_full_match(trim(sale_customer_id), '[0-9]+')
UNION ALL
SELECT src_file, id, 'missing_product', sale_product_id FROM pet_feed
WHERE sale_product_id IS NULL OR NOT regexp_full_match(trim(sale_product_id), '[0-9]+')
