-- Raw rows in, clean rows out, and rows dropped for no score or as repeats.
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
)
SELECT r.raw_rows, c.clean_rows, r.raw_rows - c.clean_rows AS discarded, r.no_score_rows,
       r.raw_rows - c.clean_rows - r.no_score_rows AS repeat_rows
FROM (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE score IS NULL) AS no_score_rows FROM scored) r,
     (SELECT count(*) AS clean_rows FROM students) c
