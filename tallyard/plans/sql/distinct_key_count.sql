-- Distinct (supplier name, store name) pairs where both are present.
SELECT count(*) AS n
FROM (SELECT DISTINCT supplier_name, store_name FROM pet_feed
      WHERE supplier_name IS NOT NULL AND store_name IS NOT NULL)
