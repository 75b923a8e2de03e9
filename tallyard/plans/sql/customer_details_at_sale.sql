WITH feed AS (
    SELECT * FROM pet_feed UNION ALL SELECT * FROM pet_feed_next
), lines AS (
    SELECT TRY_CAST(trim(sale_customer_id) AS BIGINT) AS customer_id,
           CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) AS day, src_file, CAST(trim(id) AS BIGINT) AS line,
           customer_first_name, customer_last_name, customer_country
    FROM feed
    WHERE regexp_full_match(trim(sale_customer_id), '[0-9]+')
      AND regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
), last_lines AS (
    SELECT * FROM lines WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY src_file DESC, line DESC) = 1
), sales AS (
    SELECT f.*, d.full_date FROM fact_sales f LEFT JOIN dim_date d ON f.date_id = d.date_id
)
SELECT s.transaction_id, s.customer_id, s.product_id, s.date_id, s.revenue,
       l.customer_first_name, l.customer_last_name, l.customer_country, l.day AS details_from
FROM sales s ASOF LEFT JOIN last_lines l ON s.customer_id = l.customer_id AND s.full_date >= l.day
