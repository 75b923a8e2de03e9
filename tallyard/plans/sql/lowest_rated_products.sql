-- Twenty products with the lowest mean review rating on their sales.
SELECT p.product_id, p.product_name, p.product_category,
       round(avg(f.review_rating), 2) AS avg_rating, max(p.product_reviews) AS max_reviews
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.review_rating IS NOT NULL
GROUP BY p.product_id, p.product_name, p.product_category
ORDER BY avg_rating ASC NULLS LAST, p.product_id, p.product_name NULLS FIRST,
         p.product_category NULLS FIRST
LIMIT 20
