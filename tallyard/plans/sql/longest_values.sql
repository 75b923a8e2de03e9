-- The ten longest distinct product descriptions, null first.
SELECT value, CAST(length(value) AS INTEGER) AS len
FROM (SELECT DISTINCT product_description AS value FROM pet_feed)
ORDER BY len DESC NULLS FIRST, value
LIMIT 10
