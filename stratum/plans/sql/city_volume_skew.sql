-- The twenty cities with the most raw results and their share of all rows.
WITH c AS (SELECT city_id, count(*) AS rows FROM assessments GROUP BY city_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, city_id ASC NULLS LAST) AS INTEGER) AS rank,
       city_id, rows, rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, city_id ASC NULLS LAST LIMIT 20
