-- Whether each directory lists each key once.
WITH s AS (SELECT code, count(*) AS n FROM state_directory GROUP BY code),
c AS (SELECT city_id, count(*) AS n FROM city_directory GROUP BY city_id)
SELECT 'state_directory' AS table_name, sum(n) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) - count(*) AS surplus FROM s
UNION ALL
SELECT 'city_directory', sum(n), count(*), count(*) FILTER (WHERE n > 1), sum(n) - count(*) FROM c
