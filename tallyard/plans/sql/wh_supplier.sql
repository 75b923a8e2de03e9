-- Warehouse suppliers: distinct cut descriptions with generated ids.
SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_contact NULLS FIRST, supplier_email NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST, supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS BIGINT) AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country
FROM (SELECT DISTINCT substr(supplier_name, 1, 100) AS supplier_name, substr(supplier_contact, 1, 50) AS supplier_contact, substr(supplier_email, 1, 100) AS supplier_email, substr(supplier_phone, 1, 20) AS supplier_phone, substr(supplier_address, 1, 50) AS supplier_address, substr(supplier_city, 1, 50) AS supplier_city, substr(supplier_country, 1, 100) AS supplier_country FROM pet_feed)
