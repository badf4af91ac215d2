-- Results and passes per state, year and 25-point score band.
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
), city_state AS (SELECT city_id, min(state_code) AS state_code FROM city_directory GROUP BY city_id)
SELECT c.state_code, s.yr, CAST(25 * floor(s.score / 25) AS DOUBLE) AS bin_start,
       count(*) AS students, count(*) FILTER (WHERE passed) AS passed
FROM students s LEFT JOIN city_state c ON s.city_id = c.city_id
GROUP BY 1, 2, 3
