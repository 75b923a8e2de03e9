-- Product dimension: distinct (id, name, category, rating, reviews) of the typed feed.
SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_product_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_product_id) AS INTEGER) END AS product_id,
       product_name, product_category, CASE WHEN regexp_full_match(trim(product_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(trim(product_rating) AS DOUBLE) END AS product_rating,
       CASE WHEN regexp_full_match(trim(product_reviews), '[+-]?[0-9]+') THEN try_cast(trim(product_reviews) AS INTEGER) END AS product_reviews
FROM pet_feed
