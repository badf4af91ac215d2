-- Orphan rows and orphan keys of every city and state reference.
SELECT 'assessments.city_id' AS child, count(*) AS orphan_rows, count(DISTINCT city_id) AS orphan_keys
FROM assessments c WHERE NOT EXISTS (SELECT 1 FROM city_directory p WHERE p.city_id = c.city_id)
UNION ALL
SELECT 'city_indicators.city_id', count(*), count(DISTINCT city_id)
FROM city_indicators c WHERE NOT EXISTS (SELECT 1 FROM city_directory p WHERE p.city_id = c.city_id)
UNION ALL
SELECT 'city_goals.city_id', count(*), count(DISTINCT city_id)
FROM city_goals c WHERE NOT EXISTS (SELECT 1 FROM city_directory p WHERE p.city_id = c.city_id)
UNION ALL
SELECT 'state_indicators.state_code', count(*), count(DISTINCT state_code)
FROM state_indicators c WHERE NOT EXISTS (SELECT 1 FROM state_directory p WHERE p.code = c.state_code)
UNION ALL
SELECT 'state_goals.state_code', count(*), count(DISTINCT state_code)
FROM state_goals c WHERE NOT EXISTS (SELECT 1 FROM state_directory p WHERE p.code = c.state_code)
UNION ALL
SELECT 'city_directory.state_code', count(*), count(DISTINCT state_code)
FROM city_directory c WHERE NOT EXISTS (SELECT 1 FROM state_directory p WHERE p.code = c.state_code)
