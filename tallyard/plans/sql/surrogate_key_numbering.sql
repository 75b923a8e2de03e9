-- Every fact row numbered 1..n in a total order, nulls first.
SELECT CAST(row_number() OVER (ORDER BY date_id NULLS FIRST, transaction_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, store_id NULLS FIRST, supplier_id NULLS FIRST, revenue NULLS FIRST, quantity NULLS FIRST, review_rating NULLS FIRST) AS BIGINT) AS seq,
       date_id, transaction_id, customer_id, product_id, store_id, supplier_id, revenue, quantity, review_rating
FROM fact_sales
