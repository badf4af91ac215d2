-- One wide row per city and year: names, rates, goal, gap, status, change
-- since the previous year and rank within the state.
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
), city_rates AS (
    SELECT city_id, yr, count(*) AS students, count(*) FILTER (WHERE passed) AS passed,
           100.0 * count(*) FILTER (WHERE passed) / count(*) AS rate,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students GROUP BY city_id, yr
), goal_long AS (
    SELECT city_id, yr, goal_year, goal_pct FROM (
        SELECT city_id, yr, 2024 AS goal_year, goal_2024 AS goal_pct FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2025, goal_2025 FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2026, goal_2026 FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2027, goal_2027 FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2028, goal_2028 FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2029, goal_2029 FROM city_goals WHERE network = 'municipal'
        UNION ALL SELECT city_id, yr, 2030, goal_2030 FROM city_goals WHERE network = 'municipal')
), goals AS (
    SELECT city_id, goal_year, max(goal_pct) AS goal_pct FROM goal_long g
    WHERE yr = (SELECT max(yr) FROM goal_long h WHERE h.city_id = g.city_id AND h.goal_year = g.goal_year)
    GROUP BY city_id, goal_year
), gaps AS (
    SELECT r.city_id, r.yr, r.weighted_rate, g.goal_pct, r.weighted_rate - g.goal_pct AS gap,
           r.weighted_rate >= g.goal_pct AS met
    FROM city_rates r LEFT JOIN goals g ON r.city_id = g.city_id AND r.yr = g.goal_year
    WHERE r.city_id IS NOT NULL
),
evo AS (
    SELECT city_id, yr, lag(yr) OVER w AS prev_yr, rate - lag(rate) OVER w AS rate_change,
           weighted_rate - lag(weighted_rate) OVER w AS weighted_change
    FROM city_rates WHERE city_id IS NOT NULL
    WINDOW w AS (PARTITION BY city_id ORDER BY yr)
), names AS (
    SELECT city_id, state_code, name AS city_name, region_name FROM city_directory
    QUALIFY row_number() OVER (PARTITION BY city_id
        ORDER BY state_code NULLS FIRST, name NULLS FIRST, region_name NULLS FIRST) = 1
), state_names AS (SELECT code AS state_code, min(name) AS state_name FROM state_directory GROUP BY code),
wide AS (
    SELECT r.city_id, r.yr, n.city_name, n.state_code, s.state_name, n.region_name, r.students,
           r.passed, r.rate, r.weighted_rate, g.goal_pct, g.gap, g.met, e.prev_yr, e.rate_change,
           e.weighted_change
    FROM city_rates r
    LEFT JOIN gaps g ON r.city_id = g.city_id AND r.yr = g.yr
    LEFT JOIN evo e ON r.city_id = e.city_id AND r.yr = e.yr
    LEFT JOIN names n ON r.city_id = n.city_id
    LEFT JOIN state_names s ON n.state_code = s.state_code
    WHERE r.city_id IS NOT NULL
)
SELECT *, CASE WHEN state_code IS NOT NULL AND weighted_rate IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY state_code, yr ORDER BY weighted_rate DESC NULLS LAST) AS INTEGER) END AS state_rank
FROM wide
