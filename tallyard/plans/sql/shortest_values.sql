-- The ten shortest distinct store states, null last.
SELECT value, CAST(length(value) AS INTEGER) AS len
FROM (SELECT DISTINCT store_state AS value FROM pet_feed)
ORDER BY len ASC NULLS LAST, value
LIMIT 10
