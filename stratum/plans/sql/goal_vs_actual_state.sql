-- Each state-year weighted rate against its all-networks goal of that year.
WITH scored AS (
    SELECT student_id, city_id, school_id, yr, network,
           CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(score) AS DOUBLE) END AS score,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight
    FROM assessments
), students AS (
    SELECT student_id, city_id, school_id, yr, network, score, weight, score >= 743 AS passed,
           CAST(CAST(weight AS VARCHAR) AS DECIMAL(38, 18)) AS wd
    FROM scored
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, yr
        ORDER BY weight DESC NULLS LAST, score DESC, city_id ASC NULLS LAST,
                 school_id ASC NULLS LAST, network ASC NULLS LAST) = 1
), city_state AS (SELECT city_id, min(state_code) AS state_code FROM city_directory GROUP BY city_id), state_rates AS (
    SELECT c.state_code, s.yr,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students s LEFT JOIN city_state c ON s.city_id = c.city_id
    GROUP BY c.state_code, s.yr
), goal_long AS (
        SELECT state_code, yr, 2024 AS goal_year, goal_2024 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2025 AS goal_year, goal_2025 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2026 AS goal_year, goal_2026 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2027 AS goal_year, goal_2027 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2028 AS goal_year, goal_2028 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2029 AS goal_year, goal_2029 AS goal_pct FROM state_goals WHERE network = 'total'
        UNION ALL SELECT state_code, yr, 2030 AS goal_year, goal_2030 AS goal_pct FROM state_goals WHERE network = 'total'
), goals AS (
    SELECT state_code, goal_year, max(goal_pct) AS goal_pct FROM goal_long g
    WHERE yr = (SELECT max(yr) FROM goal_long h WHERE h.state_code = g.state_code AND h.goal_year = g.goal_year)
    GROUP BY state_code, goal_year
)
SELECT r.state_code, r.yr, r.weighted_rate, g.goal_pct, r.weighted_rate - g.goal_pct AS gap,
       r.weighted_rate >= g.goal_pct AS met
FROM state_rates r LEFT JOIN goals g ON r.state_code = g.state_code AND r.yr = g.goal_year
WHERE r.state_code IS NOT NULL
