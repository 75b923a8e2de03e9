WITH lines AS (
    SELECT DISTINCT trim(sale_customer_id)::bigint AS customer_id, customer_first_name, customer_last_name,
           customer_country, src_file, id::bigint AS line
    FROM (SELECT * FROM pet_feed UNION ALL SELECT * FROM pet_feed_next)
    WHERE regexp_full_match(trim(sale_customer_id), '[0-9]+')
), compared AS (
    SELECT *, row_number() OVER w = 1
        OR lower(trim(customer_first_name)) IS DISTINCT FROM lag(lower(trim(customer_first_name))) OVER w
        OR lower(trim(customer_last_name)) IS DISTINCT FROM lag(lower(trim(customer_last_name))) OVER w
        OR lower(trim(customer_country)) IS DISTINCT FROM lag(lower(trim(customer_country))) OVER w AS starts
    FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY src_file, line)
)
SELECT customer_id, row_number() OVER w::int AS version, customer_first_name, customer_last_name, customer_country,
       src_file AS from_file, line AS from_line, lead(src_file) OVER w AS to_file, lead(line) OVER w AS to_line,
       lead(src_file) OVER w IS NULL AS is_current
FROM compared WHERE starts
WINDOW w AS (PARTITION BY customer_id ORDER BY src_file, line)
