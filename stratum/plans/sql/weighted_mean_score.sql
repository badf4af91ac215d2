-- Plain and weighted mean score per city and year.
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
-- Exact sums: each value as DECIMAL(18, 6) of its shortest decimal text.
, dec AS (
    SELECT city_id, yr, CAST(CAST(score AS VARCHAR) AS DECIMAL(18, 6)) AS sd,
           CAST(CAST(weight AS VARCHAR) AS DECIMAL(18, 6)) AS wd6
    FROM students
)
SELECT city_id, yr, count(*) AS students,
       CAST(CAST(sum(sd) AS VARCHAR) AS DOUBLE) / CAST(count(sd) AS DOUBLE) AS mean_score,
       CAST(CAST(sum(wd6 * sd) AS VARCHAR) AS DOUBLE)
           / CAST(CAST(sum(CASE WHEN sd IS NOT NULL THEN wd6 END) AS VARCHAR) AS DOUBLE) AS weighted_mean_score
FROM dec GROUP BY city_id, yr
