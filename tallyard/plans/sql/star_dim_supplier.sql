-- Supplier dimension numbered by name (then the other columns), nulls first.
SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_email NULLS FIRST, supplier_country NULLS FIRST, supplier_city NULLS FIRST, supplier_address NULLS FIRST, supplier_phone NULLS FIRST) AS BIGINT)
         AS supplier_id,
       supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone
FROM (SELECT DISTINCT supplier_name, supplier_email, supplier_country, supplier_city, supplier_address, supplier_phone FROM pet_feed)
