-- Change of each state's rates since its previous observed year.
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
), city_state AS (SELECT city_id, min(state_code) AS state_code FROM city_directory GROUP BY city_id), state_rates AS (
    SELECT c.state_code, s.yr,
           100.0 * count(*) FILTER (WHERE passed) / count(*) AS rate,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students s LEFT JOIN city_state c ON s.city_id = c.city_id
    GROUP BY c.state_code, s.yr
)
SELECT state_code, yr, rate, weighted_rate,
       lag(yr) OVER w AS prev_yr, lag(rate) OVER w AS prev_rate,
       lag(weighted_rate) OVER w AS prev_weighted_rate,
       rate - lag(rate) OVER w AS rate_change,
       weighted_rate - lag(weighted_rate) OVER w AS weighted_change
FROM state_rates WHERE state_code IS NOT NULL
WINDOW w AS (PARTITION BY state_code ORDER BY yr)
