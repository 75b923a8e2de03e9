-- Store names seen with more than one value of any store attribute.
SELECT store_name,
       count(DISTINCT store_location) AS location_variants,
       count(DISTINCT store_city) AS city_variants,
       count(DISTINCT store_state) AS state_variants,
       count(DISTINCT store_country) AS country_variants,
       count(DISTINCT store_phone) AS phone_variants,
       count(DISTINCT store_email) AS email_variants,
       count(*) AS total_rows
FROM pet_feed
WHERE store_name IS NOT NULL
GROUP BY store_name
HAVING count(DISTINCT store_location) > 1 OR count(DISTINCT store_city) > 1
    OR count(DISTINCT store_state) > 1 OR count(DISTINCT store_country) > 1
    OR count(DISTINCT store_phone) > 1 OR count(DISTINCT store_email) > 1
ORDER BY total_rows DESC, store_name
