-- Sale-column values that fail their declared types.
SELECT src_file, id, 'sale_date' AS column_name, sale_date AS value, 'bad_value' AS problem
FROM pet_feed
WHERE sale_date IS NOT NULL
  AND (NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       OR try_strptime(sale_date, '%m/%d/%Y') IS NULL)
UNION ALL
SELECT src_file, id, 'sale_quantity', sale_quantity, 'bad_value'
FROM pet_feed
WHERE sale_quantity IS NOT NULL AND NOT regexp_full_match(trim(sale_quantity), '[0-9]+')
UNION ALL
SELECT src_file, id, 'sale_total_price', sale_total_price, 'bad_value'
FROM pet_feed
WHERE sale_total_price IS NOT NULL
  AND (NOT regexp_full_match(trim(sale_total_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       OR try_cast(trim(sale_total_price) AS DECIMAL(10,2)) IS NULL)
UNION ALL
SELECT src_file, id, 'product_price', product_price, 'bad_value'
FROM pet_feed
WHERE product_price IS NOT NULL
  AND (NOT regexp_full_match(trim(product_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       OR try_cast(trim(product_price) AS DECIMAL(10,2)) IS NULL)
UNION ALL
SELECT src_file, id, 'store_state', store_state, 'too_long'
FROM pet_feed
WHERE length(store_state) > 10
