-- Repeated or null keys in every star dimension.
SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*) AS n
FROM dim_customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, count(*)
FROM dim_product GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_store', store_id, count(*)
FROM dim_store GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_date', date_id, count(*)
FROM dim_date GROUP BY date_id HAVING date_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_supplier', supplier_id, count(*)
FROM dim_supplier GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
