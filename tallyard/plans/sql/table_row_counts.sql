-- Row count of the landed feed and of each star table.
SELECT 'pet_feed' AS table_name, count(*) AS row_count FROM pet_feed
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
