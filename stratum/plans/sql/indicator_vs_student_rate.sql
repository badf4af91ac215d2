-- Published city indicator rate against the weighted rate from student results.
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
), published AS (
    SELECT city_id, yr, network, max(rate) AS published_rate FROM city_indicators
    WHERE rate IS NOT NULL GROUP BY city_id, yr, network
), computed AS (
    SELECT city_id, yr, network,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS student_rate
    FROM students GROUP BY city_id, yr, network
)
SELECT p.city_id, p.yr, p.network, p.published_rate, c.student_rate,
       c.student_rate - p.published_rate AS diff
FROM published p JOIN computed c ON p.city_id = c.city_id AND p.yr = c.yr AND p.network = c.network
WHERE c.student_rate IS NOT NULL
