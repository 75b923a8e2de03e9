-- Country spellings that differ only in case or surrounding spaces.
WITH raw AS (
  SELECT customer_country AS raw_value, lower(trim(customer_country)) AS normalized,
         count(*) AS lines
  FROM pet_feed WHERE customer_country IS NOT NULL
  GROUP BY customer_country
)
SELECT raw_value, normalized, lines
FROM raw
WHERE normalized IN (SELECT normalized FROM raw GROUP BY normalized HAVING count(*) >= 2)
