-- Date dimension over the distinct sale-date spellings.
SELECT CAST(row_number() OVER (ORDER BY full_date NULLS FIRST, sale_date NULLS FIRST) AS BIGINT)
         AS date_id,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day
FROM (SELECT DISTINCT sale_date, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS full_date FROM pet_feed)
