-- Seller-store links through the store phone number.
WITH st AS (
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST, store_country NULLS FIRST, store_phone NULLS FIRST, store_email NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM (SELECT DISTINCT substr(store_name, 1, 100) AS store_name, substr(store_location, 1, 200) AS store_location, substr(store_city, 1, 50) AS store_city, substr(store_state, 1, 10) AS store_state, substr(store_country, 1, 100) AS store_country, substr(store_phone, 1, 20) AS store_phone, substr(store_email, 1, 100) AS store_email FROM pet_feed)
), p AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_seller_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_seller_id) AS INTEGER) END AS seller_id, substr(store_phone, 1, 20) AS phone
  FROM pet_feed
)
SELECT DISTINCT p.seller_id, st.store_id
FROM p JOIN st ON st.store_phone = p.phone
WHERE p.seller_id IS NOT NULL
