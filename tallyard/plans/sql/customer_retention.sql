WITH sales AS (
    SELECT f.customer_id, CAST(date_trunc('month', d.full_date) AS DATE) AS month, f.revenue
    FROM fact_sales f JOIN dim_date d USING (date_id)
    WHERE f.customer_id IS NOT NULL AND d.full_date IS NOT NULL
), starts AS (
    SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM sales JOIN starts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
