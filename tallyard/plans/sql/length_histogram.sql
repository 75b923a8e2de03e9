-- The ten greatest product description lengths and how many values have each.
SELECT count(product_description) AS count_of_words, CAST(length(product_description) AS INTEGER) AS len
FROM pet_feed
GROUP BY length(product_description)
ORDER BY len DESC NULLS FIRST
LIMIT 10
