WITH described AS (
    SELECT 1 AS rebuild, 'store' AS entity, store_name AS name, store_city AS city, store_country AS country,
           NULL AS email, NULL AS address, NULL AS phone FROM pet_feed
    UNION SELECT 2, 'store', store_name, store_city, store_country, NULL, NULL, NULL FROM pet_feed_next
    UNION SELECT 1, 'supplier', supplier_name, supplier_city, supplier_country, supplier_email, supplier_address,
                 supplier_phone FROM pet_feed
    UNION SELECT 2, 'supplier', supplier_name, supplier_city, supplier_country, supplier_email, supplier_address,
                 supplier_phone FROM pet_feed_next
), stored AS (
    SELECT 'store' AS entity, store_id AS id, store_name AS name, store_city AS city, store_country AS country,
           NULL AS email, NULL AS address, NULL AS phone FROM dim_store
    UNION ALL
    SELECT 'supplier', supplier_id, supplier_name, supplier_city, supplier_country, supplier_email, supplier_address,
           supplier_phone FROM dim_supplier
), fresh AS (
    SELECT min(rebuild) AS rebuild, entity, name, city, country, email, address, phone
    FROM described d
    WHERE NOT EXISTS (
        SELECT 1 FROM stored s
        WHERE s.entity = d.entity AND s.name IS NOT DISTINCT FROM d.name AND s.city IS NOT DISTINCT FROM d.city
          AND s.country IS NOT DISTINCT FROM d.country AND s.email IS NOT DISTINCT FROM d.email
          AND s.address IS NOT DISTINCT FROM d.address AND s.phone IS NOT DISTINCT FROM d.phone)
    GROUP BY ALL
)
SELECT entity, id, name, city, country, email, address, phone, CAST(NULL AS VARCHAR) AS added_by FROM stored
UNION ALL
SELECT entity, (SELECT max(id) FROM stored s WHERE s.entity = f.entity)
       + row_number() OVER (PARTITION BY entity ORDER BY rebuild, name NULLS FIRST, city NULLS FIRST,
                            country NULLS FIRST, email NULLS FIRST, address NULLS FIRST, phone NULLS FIRST),
       name, city, country, email, address, phone,
       CASE rebuild WHEN 1 THEN 'pet_feed' ELSE 'pet_feed_next' END
FROM fresh f
