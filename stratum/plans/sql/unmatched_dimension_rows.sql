-- States and cities of the clean indicator tables that carry no directory name.
WITH states AS (
    SELECT i.state_code, d.name AS state_name FROM (
        SELECT state_code FROM state_indicators
        QUALIFY row_number() OVER (PARTITION BY state_code, yr, network, grade ORDER BY rate) = 1) i
    LEFT JOIN state_directory d ON i.state_code = d.code
), cities AS (
    SELECT i.city_id, d.name AS city_name FROM (
        SELECT city_id FROM city_indicators
        QUALIFY row_number() OVER (PARTITION BY city_id, yr, network, grade ORDER BY rate) = 1) i
    LEFT JOIN city_directory d ON i.city_id = d.city_id
)
SELECT 'state' AS level, state_code AS entity_id, count(*) AS rows FROM states WHERE state_name IS NULL GROUP BY state_code
UNION ALL
SELECT 'city', city_id, count(*) FROM cities WHERE city_name IS NULL GROUP BY city_id
