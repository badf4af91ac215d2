-- 95% Wilson intervals of each city-year rate; the weighted rate uses Kish's
-- effective sample size.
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
),
parts AS (
    SELECT city_id, yr, count(*) AS students, count(*) FILTER (WHERE passed) AS passed,
           100.0 * count(*) FILTER (WHERE passed) / count(*) AS rate,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate,
           CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE) AS w_all,
           CAST(CAST(sum(CAST(CAST(weight AS VARCHAR) AS DECIMAL(18, 6)) * CAST(CAST(weight AS VARCHAR) AS DECIMAL(18, 6))) AS VARCHAR) AS DOUBLE) AS w2
    FROM students GROUP BY city_id, yr
), x AS (
    SELECT *, CAST(students AS DOUBLE) AS n, passed / CAST(students AS DOUBLE) AS p,
           w_all * w_all / w2 AS effective_n, weighted_rate / 100.0 AS pw
    FROM parts
)
SELECT city_id, yr, students, passed, rate,
       CASE WHEN n > 0 AND (p) IS NOT NULL THEN greatest(0.0, 100.0 * (((p) + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (2.0 * n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / n) - CAST(1.96 AS DOUBLE) * sqrt((p) * (1.0 - (p)) / n + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (4.0 * n * n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / n))) END AS rate_low,
       CASE WHEN n > 0 AND (p) IS NOT NULL THEN least(100.0, 100.0 * (((p) + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (2.0 * n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / n) + CAST(1.96 AS DOUBLE) * sqrt((p) * (1.0 - (p)) / n + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (4.0 * n * n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / n))) END AS rate_high,
       weighted_rate, effective_n,
       CASE WHEN effective_n > 0 AND (pw) IS NOT NULL THEN greatest(0.0, 100.0 * (((pw) + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (2.0 * effective_n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / effective_n) - CAST(1.96 AS DOUBLE) * sqrt((pw) * (1.0 - (pw)) / effective_n + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (4.0 * effective_n * effective_n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / effective_n))) END AS weighted_low,
       CASE WHEN effective_n > 0 AND (pw) IS NOT NULL THEN least(100.0, 100.0 * (((pw) + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (2.0 * effective_n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / effective_n) + CAST(1.96 AS DOUBLE) * sqrt((pw) * (1.0 - (pw)) / effective_n + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / (4.0 * effective_n * effective_n)) / (1.0 + (CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE)) / effective_n))) END AS weighted_high,
       coalesce(effective_n, 0.0) < 30 AS small_sample
FROM x
