-- Sales, revenue and units per review rating rounded to one decimal.
SELECT round(review_rating, 1) AS rating_group, count(transaction_id) AS sales_count,
       CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) / NULLIF(count(revenue), 0) AS avg_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales
WHERE review_rating IS NOT NULL
GROUP BY round(review_rating, 1)
ORDER BY rating_group
