WITH lines AS (
    SELECT DISTINCT ON (src_file, id) *,
           strftime(CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN TRY_STRPTIME(sale_date, '%m/%d/%Y') END, '%Y-%m') AS sale_month
    FROM (SELECT * FROM pet_feed UNION ALL SELECT * FROM pet_feed_next)
), grouped AS (
    SELECT unnest(['sale_product_id', 'product_category', 'product_rating', 'sale_customer_id', 'customer_country',
                   'store_name', 'store_city', 'store_country', 'supplier_name', 'supplier_country',
                   'sale_month']) AS grouping,
           unnest([sale_product_id, product_category, product_rating, sale_customer_id, customer_country,
                   store_name, store_city, store_country, supplier_name, supplier_country,
                   sale_month]) AS group_value,
           sale_customer_id AS customer, trim(sale_total_price) AS price, trim(sale_quantity) AS quantity
    FROM lines
)
SELECT "grouping", group_value, count(*) AS sales,
       CAST(sum(CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?')
                     THEN CAST(price AS DECIMAL(28, 6)) END) AS DOUBLE) AS revenue,
       CAST(sum(CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN CAST(quantity AS BIGINT) END) AS BIGINT) AS units,
       count(DISTINCT customer) AS customers
FROM grouped GROUP BY "grouping", group_value
