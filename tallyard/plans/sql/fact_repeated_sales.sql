-- Fact rows repeated with only the supplier or only the date changed.
SELECT 'supplier_id' AS varying, transaction_id, customer_id, product_id,
       count(DISTINCT supplier_id) + max(CASE WHEN supplier_id IS NULL THEN 1 ELSE 0 END)
         AS variants
FROM fact_sales
GROUP BY transaction_id, customer_id, product_id, store_id, date_id, revenue, quantity,
         review_rating
HAVING count(DISTINCT supplier_id) + max(CASE WHEN supplier_id IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT 'date_id', transaction_id, customer_id, product_id,
       count(DISTINCT date_id) + max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END)
FROM fact_sales
GROUP BY transaction_id, customer_id, product_id, store_id, supplier_id, revenue, quantity,
         review_rating
HAVING count(DISTINCT date_id) + max(CASE WHEN date_id IS NULL THEN 1 ELSE 0 END) > 1
