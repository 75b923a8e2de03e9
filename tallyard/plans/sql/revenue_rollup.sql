-- Month, year and grand totals of sales in one result.
SELECT CASE grouping(d.year, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END
         AS level,
       d.year, d.month, count(f.transaction_id) AS sales_count,
       CAST(sum(CAST(f.revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
WHERE d.year IS NOT NULL
GROUP BY ROLLUP (d.year, d.month)
ORDER BY d.year NULLS LAST, d.month NULLS LAST
