-- Mean growth of each school's children among peers who started alike.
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
), lagged AS (
    SELECT school_id, yr, score, lag(yr) OVER w AS prev_yr, lag(score) OVER w AS prev_score
    FROM students WHERE student_id IS NOT NULL
    WINDOW w AS (PARTITION BY student_id ORDER BY yr)
), ranked AS (
    SELECT school_id, yr,
           100.0 * (rank() OVER (peers ORDER BY score) - 1
                    + count(*) OVER (PARTITION BY yr, prev_yr, floor(prev_score / 25), score) / 2.0)
               / count(*) OVER peers AS growth
    FROM lagged WHERE prev_yr IS NOT NULL
    WINDOW peers AS (PARTITION BY yr, prev_yr, floor(prev_score / 25))
)
SELECT school_id, yr, count(*) AS children, avg(growth) AS mean_growth
FROM ranked WHERE school_id IS NOT NULL GROUP BY school_id, yr
