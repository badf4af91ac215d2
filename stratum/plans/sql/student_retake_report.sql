-- Student-years with more than one raw result.
WITH scored AS (SELECT student_id, yr, city_id, CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(score) AS DOUBLE) END AS s FROM assessments)
SELECT student_id, yr, count(*) AS rows, count(s) AS scored_rows, count(DISTINCT s) AS distinct_scores,
       min(s) AS min_score, max(s) AS max_score, count(DISTINCT city_id) AS cities
FROM scored GROUP BY student_id, yr HAVING count(*) >= 2
