-- Correlation of review rating and revenue, overall and per product category.
WITH used AS (
  SELECT product_id, review_rating, revenue FROM fact_sales
  WHERE review_rating IS NOT NULL AND revenue IS NOT NULL
)
SELECT CAST(NULL AS VARCHAR) AS product_category, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(review_rating) > 0 AND var_pop(revenue) > 0
            THEN corr(review_rating, revenue) END AS correlation
FROM used
UNION ALL
SELECT p.product_category, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(u.review_rating) > 0 AND var_pop(u.revenue) > 0
            THEN corr(u.review_rating, u.revenue) END AS correlation
FROM used u JOIN dim_product p ON u.product_id = p.product_id
WHERE p.product_category IS NOT NULL
GROUP BY p.product_category
