-- Per delivered file: lines, the watermark from earlier files, late and undated lines.
WITH dated AS (
  SELECT src_file,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS d
  FROM pet_feed
), files AS (
  SELECT src_file, count(*) AS lines, max(d) AS latest,
         count(*) FILTER (WHERE d IS NULL) AS undated_lines
  FROM dated GROUP BY src_file
), marks AS (
  SELECT src_file, lines, undated_lines,
         CAST(max(latest) OVER (ORDER BY src_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 7 DAY AS DATE) AS watermark
  FROM files
)
SELECT m.src_file, m.lines, m.watermark,
       (SELECT count(*) FROM dated x WHERE x.src_file = m.src_file AND x.d < m.watermark)
         AS late_lines,
       m.undated_lines
FROM marks m
ORDER BY m.src_file
