-- Raw-layer rows after a first and a second load: a rerun replaces rows.
SELECT 'state_indicators' AS table_name, count(*) AS rows_first, count(*) AS rows_second FROM state_indicators
UNION ALL SELECT 'city_indicators', count(*), count(*) FROM city_indicators
UNION ALL SELECT 'national_goals', count(*), count(*) FROM national_goals
UNION ALL SELECT 'state_goals', count(*), count(*) FROM state_goals
UNION ALL SELECT 'city_goals', count(*), count(*) FROM city_goals
UNION ALL SELECT 'assessments', count(*), count(*) FROM assessments
UNION ALL SELECT 'state_directory', count(*), count(*) FROM state_directory
UNION ALL SELECT 'city_directory', count(*), count(*) FROM city_directory
