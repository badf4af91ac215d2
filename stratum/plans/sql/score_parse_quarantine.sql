-- Raw results whose score text is present but is not a usable number.
SELECT student_id, yr, city_id, score AS score_text FROM assessments
WHERE score IS NOT NULL AND (CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(score) AS DOUBLE) END) IS NULL
