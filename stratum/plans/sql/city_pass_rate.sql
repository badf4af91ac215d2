-- Plain and weighted literacy rate per city and year.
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
)
SELECT * FROM city_rates
