-- Rating buckets with 32-bit integer counts and 32-bit float amounts.
SELECT CAST(round(review_rating, 1) AS FLOAT) AS rating_group,
       CAST(count(transaction_id) AS INTEGER) AS sales_count,
       CAST(CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS FLOAT) AS total_revenue,
       CAST(CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) / NULLIF(count(revenue), 0)
            AS FLOAT) AS avg_revenue,
       CAST(sum(quantity) AS INTEGER) AS total_quantity
FROM fact_sales
WHERE review_rating IS NOT NULL
GROUP BY round(review_rating, 1)
ORDER BY rating_group
