-- Every rule is counted over every line, by pairing each line's values with one another.
WITH named AS (
  SELECT column_name AS name, column_index AS place,
         regexp_extract(column_name, '^(sale_)?(customer|seller|product|store|supplier)_', 2) AS entity
  FROM duckdb_columns() WHERE table_name = 'pet_feed'
),
line AS (SELECT row_number() OVER () AS line, * FROM pet_feed),
cell AS (
  SELECT u.line, n.entity, n.name, n.place, u.held
  FROM (FROM line UNPIVOT INCLUDE NULLS (held FOR name IN (COLUMNS(* EXCLUDE (line))))) u
  JOIN named n ON n.name = u.name WHERE n.entity <> ''
),
counted AS (
  SELECT a.entity, a.name AS a, b.name AS b, c.name AS c, a.held AS held_a, b.held AS held_b, count(*) AS lines
  FROM cell a
  JOIN cell b ON b.line = a.line AND b.entity = a.entity AND b.place >= a.place
  JOIN cell c ON c.line = a.line AND c.entity = a.entity AND c.place NOT IN (a.place, b.place)
  GROUP BY a.entity, a.name, b.name, c.name, a.held, b.held, c.held
),
rule AS (
  SELECT entity, a, b, c, sum(broken)::BIGINT AS broken_lines
  FROM (SELECT entity, a, b, c, sum(lines) - max(lines) AS broken
        FROM counted GROUP BY entity, a, b, c, held_a, held_b)
  GROUP BY entity, a, b, c
  HAVING sum(broken) <= 0.05 * (SELECT count(*) FROM pet_feed)
)
SELECT entity, CASE WHEN a = b THEN a ELSE a || ',' || b END AS determinant, c AS dependent, broken_lines
FROM rule r
WHERE a = b OR NOT EXISTS (SELECT 1 FROM rule s WHERE s.a = s.b AND s.c = r.c AND s.a IN (r.a, r.b))
