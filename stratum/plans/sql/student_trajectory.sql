-- Score change and literacy change between a student's consecutive observed years.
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
    SELECT student_id, yr, score, passed,
           lag(yr) OVER w AS prev_yr, lag(score) OVER w AS prev_score, lag(passed) OVER w AS prev_passed
    FROM students WHERE student_id IS NOT NULL
    WINDOW w AS (PARTITION BY student_id ORDER BY yr)
)
SELECT student_id, yr, prev_yr, score, prev_score, score - prev_score AS score_change, passed, prev_passed,
       (NOT prev_passed) AND passed AS became_literate, prev_passed AND NOT passed AS fell_behind
FROM lagged WHERE prev_yr IS NOT NULL
