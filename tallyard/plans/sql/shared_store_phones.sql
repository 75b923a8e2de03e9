-- Phone numbers used by two or more distinct stores.
SELECT store_phone, count(DISTINCT (store_name, store_location, store_city, store_country))
         AS stores,
       count(*) AS lines
FROM pet_feed
WHERE store_phone IS NOT NULL
GROUP BY store_phone
HAVING count(DISTINCT (store_name, store_location, store_city, store_country)) >= 2
