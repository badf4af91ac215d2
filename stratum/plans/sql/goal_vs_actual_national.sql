-- The national weighted rate per year against the national all-networks goal.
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
), nation AS (
    SELECT yr, 100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students GROUP BY yr
), goal_long AS (
        SELECT yr, 2024 AS goal_year, goal_2024 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2025 AS goal_year, goal_2025 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2026 AS goal_year, goal_2026 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2027 AS goal_year, goal_2027 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2028 AS goal_year, goal_2028 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2029 AS goal_year, goal_2029 AS goal_pct FROM national_goals WHERE network = 'total'
        UNION ALL SELECT yr, 2030 AS goal_year, goal_2030 AS goal_pct FROM national_goals WHERE network = 'total'
), goals AS (
    SELECT goal_year, max(goal_pct) AS goal_pct FROM goal_long g
    WHERE yr = (SELECT max(yr) FROM goal_long h WHERE h.goal_year = g.goal_year)
    GROUP BY goal_year
)
SELECT r.yr, r.weighted_rate, g.goal_pct, r.weighted_rate - g.goal_pct AS gap,
       r.weighted_rate >= g.goal_pct AS met
FROM nation r LEFT JOIN goals g ON r.yr = g.goal_year
