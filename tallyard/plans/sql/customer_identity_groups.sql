-- Customer ids grouped through shared emails, by brute-force reachability.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT TRY_CAST(trim(sale_customer_id) AS INTEGER) AS customer_id,
         lower(trim(customer_email)) AS email
  FROM pet_feed
  WHERE customer_email IS NOT NULL AND regexp_full_match(trim(sale_customer_id), '[0-9]+')
), ids AS (
  SELECT DISTINCT customer_id FROM pairs WHERE customer_id IS NOT NULL
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM pairs a JOIN pairs b ON a.email = b.email
  WHERE a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL
), reach(node, label) AS (
  SELECT customer_id, customer_id FROM ids
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.label
), comp AS (
  SELECT node AS customer_id, min(label) AS group_id FROM reach GROUP BY node
), sizes AS (
  SELECT group_id, count(*) AS group_size FROM comp GROUP BY group_id
), mails AS (
  SELECT c.group_id, count(DISTINCT p.email) AS emails
  FROM pairs p JOIN comp c ON p.customer_id = c.customer_id GROUP BY c.group_id
)
SELECT c.customer_id, c.group_id, s.group_size, m.emails
FROM comp c JOIN sizes s USING (group_id) JOIN mails m USING (group_id)
