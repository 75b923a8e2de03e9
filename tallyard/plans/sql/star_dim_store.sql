-- Store dimension numbered by name, city (then country), nulls first.
SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST,
                                      store_country NULLS FIRST) AS BIGINT) AS store_id,
       store_name, store_city, store_country
FROM (SELECT DISTINCT store_name, store_city, store_country FROM pet_feed)
