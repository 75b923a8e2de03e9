-- How each dimension lookup of the fact drops or multiplies sales.
SELECT 'customer' AS dimension,
       count(*) FILTER (WHERE f.customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE f.customer_id IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.n = 1) AS single,
       count(*) FILTER (WHERE m.n >= 2) AS multiple,
       CAST(coalesce(sum(m.n - 1) FILTER (WHERE m.n >= 2), 0) AS BIGINT) AS extra_rows
FROM fact_sales f
LEFT JOIN (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id) m ON f.customer_id = m.customer_id
UNION ALL
SELECT 'product' AS dimension,
       count(*) FILTER (WHERE f.product_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE f.product_id IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.n = 1) AS single,
       count(*) FILTER (WHERE m.n >= 2) AS multiple,
       CAST(coalesce(sum(m.n - 1) FILTER (WHERE m.n >= 2), 0) AS BIGINT) AS extra_rows
FROM fact_sales f
LEFT JOIN (SELECT product_id, count(*) AS n FROM dim_product GROUP BY product_id) m ON f.product_id = m.product_id
UNION ALL
SELECT 'store' AS dimension,
       count(*) FILTER (WHERE f.store_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE f.store_id IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.n = 1) AS single,
       count(*) FILTER (WHERE m.n >= 2) AS multiple,
       CAST(coalesce(sum(m.n - 1) FILTER (WHERE m.n >= 2), 0) AS BIGINT) AS extra_rows
FROM fact_sales f
LEFT JOIN (SELECT store_id, count(*) AS n FROM dim_store GROUP BY store_id) m ON f.store_id = m.store_id
UNION ALL
SELECT 'date' AS dimension,
       count(*) FILTER (WHERE f.date_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE f.date_id IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.n = 1) AS single,
       count(*) FILTER (WHERE m.n >= 2) AS multiple,
       CAST(coalesce(sum(m.n - 1) FILTER (WHERE m.n >= 2), 0) AS BIGINT) AS extra_rows
FROM fact_sales f
LEFT JOIN (SELECT date_id, count(*) AS n FROM dim_date GROUP BY date_id) m ON f.date_id = m.date_id
UNION ALL
SELECT 'supplier' AS dimension,
       count(*) FILTER (WHERE f.supplier_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE f.supplier_id IS NOT NULL AND m.n IS NULL) AS unmatched,
       count(*) FILTER (WHERE m.n = 1) AS single,
       count(*) FILTER (WHERE m.n >= 2) AS multiple,
       CAST(coalesce(sum(m.n - 1) FILTER (WHERE m.n >= 2), 0) AS BIGINT) AS extra_rows
FROM fact_sales f
LEFT JOIN (SELECT supplier_id, count(*) AS n FROM dim_supplier GROUP BY supplier_id) m ON f.supplier_id = m.supplier_id
