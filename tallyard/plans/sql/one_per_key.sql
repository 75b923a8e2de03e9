-- The first delivered line of every customer id text.
SELECT sale_customer_id, src_file, id, customer_country
FROM (
  SELECT sale_customer_id, src_file, id, customer_country,
         row_number() OVER (PARTITION BY sale_customer_id ORDER BY src_file, CAST(id AS BIGINT))
           AS rk
  FROM pet_feed WHERE sale_customer_id IS NOT NULL
)
WHERE rk = 1
