-- Result keys present in only one of the raw and clean layers.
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
), raw_keys AS (SELECT DISTINCT student_id, yr FROM assessments),
clean_keys AS (SELECT DISTINCT student_id, yr FROM students)
SELECT student_id, yr, 'raw_only' AS side FROM raw_keys r
WHERE NOT EXISTS (SELECT 1 FROM clean_keys c WHERE c.student_id IS NOT DISTINCT FROM r.student_id AND c.yr IS NOT DISTINCT FROM r.yr)
UNION ALL
SELECT student_id, yr, 'clean_only' FROM clean_keys c
WHERE NOT EXISTS (SELECT 1 FROM raw_keys r WHERE c.student_id IS NOT DISTINCT FROM r.student_id AND c.yr IS NOT DISTINCT FROM r.yr)
