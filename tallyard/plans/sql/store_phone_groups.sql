-- Store records grouped by shared phone, email or address, by brute-force reachability.
WITH RECURSIVE records AS (
  SELECT DISTINCT store_name, store_location, store_city, store_state, store_country,
         store_phone, store_email
  FROM pet_feed
), numbered AS (
  SELECT row_number() OVER () AS node, * FROM records
), links AS (
  SELECT node, 'phone:' || store_phone AS link FROM numbered WHERE store_phone IS NOT NULL
  UNION ALL
  SELECT node, 'email:' || store_email FROM numbered WHERE store_email IS NOT NULL
  UNION ALL
  SELECT node, 'address:' || store_name || chr(1) || store_location || chr(1) || store_city
  FROM numbered
  WHERE store_name IS NOT NULL AND store_location IS NOT NULL AND store_city IS NOT NULL
), edges AS (
  SELECT DISTINCT a.node AS src, b.node AS dst FROM links a JOIN links b ON a.link = b.link
), reach(node, label) AS (
  SELECT node, node FROM numbered
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.label
), comp AS (
  SELECT node, min(label) AS grp FROM reach GROUP BY node
), groups AS (
  SELECT c.grp, min(n.store_phone) AS group_key, count(*) AS group_size
  FROM comp c JOIN numbered n ON n.node = c.node GROUP BY c.grp
)
SELECT n.store_name, n.store_location, n.store_city, n.store_state, n.store_country,
       n.store_phone, n.store_email, g.group_key, g.group_size
FROM numbered n JOIN comp c ON n.node = c.node JOIN groups g ON g.grp = c.grp
