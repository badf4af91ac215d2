-- The 200 smallest distinct city ids with their position.
SELECT CAST(row_number() OVER (ORDER BY city_id) AS INTEGER) AS rn, city_id
FROM (SELECT DISTINCT city_id FROM city_indicators WHERE city_id IS NOT NULL)
ORDER BY city_id LIMIT 200
