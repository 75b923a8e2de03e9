-- The top products table as read back from the columnar store.
SELECT p.product_id, p.product_name, p.product_category,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(f.revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.product_category
ORDER BY total_quantity DESC NULLS LAST, p.product_id, p.product_name NULLS FIRST,
         p.product_category NULLS FIRST
LIMIT 10
