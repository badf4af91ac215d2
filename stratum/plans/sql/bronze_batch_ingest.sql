-- Rows copied per source table into the raw layer, with the stamped source name.
SELECT 'state_indicators' AS table_name, count(*) AS rows, 'state_indicators' AS source_table FROM state_indicators
UNION ALL SELECT 'city_indicators', count(*), 'city_indicators' FROM city_indicators
UNION ALL SELECT 'national_goals', count(*), 'national_goals' FROM national_goals
UNION ALL SELECT 'state_goals', count(*), 'state_goals' FROM state_goals
UNION ALL SELECT 'city_goals', count(*), 'city_goals' FROM city_goals
UNION ALL SELECT 'assessments', count(*), 'assessments' FROM assessments
UNION ALL SELECT 'state_directory', count(*), 'state_directory' FROM state_directory
UNION ALL SELECT 'city_directory', count(*), 'city_directory' FROM city_directory
