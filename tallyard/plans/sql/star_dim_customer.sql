-- Customer dimension: distinct (id, names, country) of the typed feed.
SELECT DISTINCT CASE WHEN regexp_full_match(trim(sale_customer_id), '[+-]?[0-9]+') THEN try_cast(trim(sale_customer_id) AS INTEGER) END AS customer_id,
       customer_first_name, customer_last_name, customer_country
FROM pet_feed
