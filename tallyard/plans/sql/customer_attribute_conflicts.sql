-- Customer ids whose name or country differs between feed lines.
SELECT sale_customer_id,
       count(DISTINCT customer_first_name)
         + max(CASE WHEN customer_first_name IS NULL THEN 1 ELSE 0 END) AS first_name_variants,
       count(DISTINCT customer_last_name)
         + max(CASE WHEN customer_last_name IS NULL THEN 1 ELSE 0 END) AS last_name_variants,
       count(DISTINCT customer_country)
         + max(CASE WHEN customer_country IS NULL THEN 1 ELSE 0 END) AS country_variants,
       count(*) AS lines
FROM pet_feed
WHERE sale_customer_id IS NOT NULL
GROUP BY sale_customer_id
HAVING first_name_variants > 1 OR last_name_variants > 1 OR country_variants > 1
