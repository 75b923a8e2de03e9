-- Fact references to dimension rows that do not exist.
SELECT 'customer_id' AS column_name, customer_id AS value, count(*) AS rows
FROM fact_sales WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, count(*)
FROM fact_sales WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'store_id', store_id, count(*)
FROM fact_sales WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'date_id', date_id, count(*)
FROM fact_sales WHERE date_id IS NOT NULL
  AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
GROUP BY date_id
UNION ALL
SELECT 'supplier_id', supplier_id, count(*)
FROM fact_sales WHERE supplier_id IS NOT NULL
  AND supplier_id NOT IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL)
GROUP BY supplier_id
