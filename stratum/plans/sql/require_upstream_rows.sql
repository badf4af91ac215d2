-- Rows of every raw input.
SELECT 'state_directory' AS table_name, count(*) AS rows FROM state_directory
UNION ALL SELECT 'city_directory', count(*) FROM city_directory
UNION ALL SELECT 'state_indicators', count(*) FROM state_indicators
UNION ALL SELECT 'city_indicators', count(*) FROM city_indicators
UNION ALL SELECT 'national_goals', count(*) FROM national_goals
UNION ALL SELECT 'state_goals', count(*) FROM state_goals
UNION ALL SELECT 'city_goals', count(*) FROM city_goals
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'event_files', count(*) FROM event_files
