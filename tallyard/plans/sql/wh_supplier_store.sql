-- Supplier-store links from phone pairs seen on one feed line.
WITH st AS (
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
FROM p JOIN sp ON sp.supplier_phone = p.supplier_phone JOIN st ON st.store_phone = p.store_phone
