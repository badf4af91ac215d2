-- Fully repeated rows in every raw input table.
SELECT 'state_directory' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM state_directory GROUP BY "code", "name", "region", "num_code")
UNION ALL
SELECT 'city_directory' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM city_directory GROUP BY "city_id", "name", "state_code", "state_name", "region_name")
UNION ALL
SELECT 'state_indicators' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM state_indicators GROUP BY "state_code", "yr", "network", "grade", "rate", "mean_score", "n_students", "state_name")
UNION ALL
SELECT 'city_indicators' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM city_indicators GROUP BY "city_id", "yr", "network", "grade", "rate", "mean_score", "n_students", "state_code")
UNION ALL
SELECT 'national_goals' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM national_goals GROUP BY "yr", "network", "rate", "goal_2024", "goal_2025", "goal_2026", "goal_2027", "goal_2028", "goal_2029", "goal_2030")
UNION ALL
SELECT 'state_goals' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM state_goals GROUP BY "state_code", "yr", "network", "rate", "goal_2024", "goal_2025", "goal_2026", "goal_2027", "goal_2028", "goal_2029", "goal_2030")
UNION ALL
SELECT 'city_goals' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM city_goals GROUP BY "city_id", "yr", "network", "rate", "goal_2024", "goal_2025", "goal_2026", "goal_2027", "goal_2028", "goal_2029", "goal_2030")
UNION ALL
SELECT 'assessments' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM assessments GROUP BY "student_id", "city_id", "school_id", "yr", "network", "score", "weight")
UNION ALL
SELECT 'event_files' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM event_files GROUP BY "file_name", "landed_at", "body")
