-- Uniqueness of the long goals table on the entity key and on the full key.
WITH goals AS (
    SELECT DISTINCT * FROM (
        SELECT yr, 2024 AS goal_year, goal_2024 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2025 AS goal_year, goal_2025 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2026 AS goal_year, goal_2026 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2027 AS goal_year, goal_2027 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2028 AS goal_year, goal_2028 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2029 AS goal_year, goal_2029 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL SELECT yr, 2030 AS goal_year, goal_2030 AS goal_pct, network, rate, 'brasil' AS scope, CAST(NULL AS VARCHAR) AS state_code, CAST(NULL AS VARCHAR) AS city_id FROM national_goals
        UNION ALL
        SELECT yr, 2024 AS goal_year, goal_2024 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2025 AS goal_year, goal_2025 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2026 AS goal_year, goal_2026 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2027 AS goal_year, goal_2027 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2028 AS goal_year, goal_2028 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2029 AS goal_year, goal_2029 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL SELECT yr, 2030 AS goal_year, goal_2030 AS goal_pct, network, rate, 'uf' AS scope, state_code, CAST(NULL AS VARCHAR) AS city_id FROM state_goals
        UNION ALL
        SELECT yr, 2024 AS goal_year, goal_2024 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2025 AS goal_year, goal_2025 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2026 AS goal_year, goal_2026 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2027 AS goal_year, goal_2027 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2028 AS goal_year, goal_2028 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2029 AS goal_year, goal_2029 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals
        UNION ALL SELECT yr, 2030 AS goal_year, goal_2030 AS goal_pct, network, rate, 'municipio' AS scope, CAST(NULL AS VARCHAR) AS state_code, city_id FROM city_goals)
),
entity AS (SELECT count(*) AS n FROM goals GROUP BY scope, state_code, city_id, goal_year),
full_key AS (SELECT count(*) AS n FROM goals GROUP BY scope, state_code, city_id, goal_year, yr, network)
SELECT 'entity' AS key_name, sum(n) AS rows, count(*) AS distinct_keys, sum(n) - count(*) AS surplus,
       count(*) FILTER (WHERE n > 1) AS repeated_keys FROM entity
UNION ALL
SELECT 'full', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1) FROM full_key
