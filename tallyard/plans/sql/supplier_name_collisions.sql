-- Supplier names held by two or more suppliers.
SELECT supplier_name, count(*) AS suppliers, min(supplier_id) AS min_id,
       max(supplier_id) AS max_id
FROM dim_supplier
GROUP BY supplier_name
HAVING count(*) >= 2
