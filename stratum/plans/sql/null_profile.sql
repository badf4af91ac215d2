-- NULL count for every column of every raw input table.
SELECT 'state_directory' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE "code" IS NULL) AS nulls, count(*) AS rows FROM state_directory
UNION ALL
SELECT 'state_directory' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS nulls, count(*) AS rows FROM state_directory
UNION ALL
SELECT 'state_directory' AS table_name, 'region' AS column_name, count(*) FILTER (WHERE "region" IS NULL) AS nulls, count(*) AS rows FROM state_directory
UNION ALL
SELECT 'state_directory' AS table_name, 'num_code' AS column_name, count(*) FILTER (WHERE "num_code" IS NULL) AS nulls, count(*) AS rows FROM state_directory
UNION ALL
SELECT 'city_directory' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE "city_id" IS NULL) AS nulls, count(*) AS rows FROM city_directory
UNION ALL
SELECT 'city_directory' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS nulls, count(*) AS rows FROM city_directory
UNION ALL
SELECT 'city_directory' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, count(*) AS rows FROM city_directory
UNION ALL
SELECT 'city_directory' AS table_name, 'state_name' AS column_name, count(*) FILTER (WHERE "state_name" IS NULL) AS nulls, count(*) AS rows FROM city_directory
UNION ALL
SELECT 'city_directory' AS table_name, 'region_name' AS column_name, count(*) FILTER (WHERE "region_name" IS NULL) AS nulls, count(*) AS rows FROM city_directory
UNION ALL
SELECT 'state_indicators' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'grade' AS column_name, count(*) FILTER (WHERE "grade" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'mean_score' AS column_name, count(*) FILTER (WHERE "mean_score" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'n_students' AS column_name, count(*) FILTER (WHERE "n_students" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'state_indicators' AS table_name, 'state_name' AS column_name, count(*) FILTER (WHERE "state_name" IS NULL) AS nulls, count(*) AS rows FROM state_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE "city_id" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'grade' AS column_name, count(*) FILTER (WHERE "grade" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'mean_score' AS column_name, count(*) FILTER (WHERE "mean_score" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'n_students' AS column_name, count(*) FILTER (WHERE "n_students" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'city_indicators' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, count(*) AS rows FROM city_indicators
UNION ALL
SELECT 'national_goals' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2024' AS column_name, count(*) FILTER (WHERE "goal_2024" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2025' AS column_name, count(*) FILTER (WHERE "goal_2025" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2026' AS column_name, count(*) FILTER (WHERE "goal_2026" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2027' AS column_name, count(*) FILTER (WHERE "goal_2027" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2028' AS column_name, count(*) FILTER (WHERE "goal_2028" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2029' AS column_name, count(*) FILTER (WHERE "goal_2029" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'national_goals' AS table_name, 'goal_2030' AS column_name, count(*) FILTER (WHERE "goal_2030" IS NULL) AS nulls, count(*) AS rows FROM national_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2024' AS column_name, count(*) FILTER (WHERE "goal_2024" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2025' AS column_name, count(*) FILTER (WHERE "goal_2025" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2026' AS column_name, count(*) FILTER (WHERE "goal_2026" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2027' AS column_name, count(*) FILTER (WHERE "goal_2027" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2028' AS column_name, count(*) FILTER (WHERE "goal_2028" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2029' AS column_name, count(*) FILTER (WHERE "goal_2029" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'state_goals' AS table_name, 'goal_2030' AS column_name, count(*) FILTER (WHERE "goal_2030" IS NULL) AS nulls, count(*) AS rows FROM state_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE "city_id" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE "rate" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2024' AS column_name, count(*) FILTER (WHERE "goal_2024" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2025' AS column_name, count(*) FILTER (WHERE "goal_2025" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2026' AS column_name, count(*) FILTER (WHERE "goal_2026" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2027' AS column_name, count(*) FILTER (WHERE "goal_2027" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2028' AS column_name, count(*) FILTER (WHERE "goal_2028" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2029' AS column_name, count(*) FILTER (WHERE "goal_2029" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'city_goals' AS table_name, 'goal_2030' AS column_name, count(*) FILTER (WHERE "goal_2030" IS NULL) AS nulls, count(*) AS rows FROM city_goals
UNION ALL
SELECT 'assessments' AS table_name, 'student_id' AS column_name, count(*) FILTER (WHERE "student_id" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'city_id' AS column_name, count(*) FILTER (WHERE "city_id" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'school_id' AS column_name, count(*) FILTER (WHERE "school_id" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'yr' AS column_name, count(*) FILTER (WHERE "yr" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'network' AS column_name, count(*) FILTER (WHERE "network" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'score' AS column_name, count(*) FILTER (WHERE "score" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'assessments' AS table_name, 'weight' AS column_name, count(*) FILTER (WHERE "weight" IS NULL) AS nulls, count(*) AS rows FROM assessments
UNION ALL
SELECT 'event_files' AS table_name, 'file_name' AS column_name, count(*) FILTER (WHERE "file_name" IS NULL) AS nulls, count(*) AS rows FROM event_files
UNION ALL
SELECT 'event_files' AS table_name, 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS nulls, count(*) AS rows FROM event_files
UNION ALL
SELECT 'event_files' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE "body" IS NULL) AS nulls, count(*) AS rows FROM event_files
