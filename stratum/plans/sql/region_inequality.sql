-- Each region's weighted rate against the nation and the spread between its states.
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
), city_state AS (SELECT city_id, min(state_code) AS state_code FROM city_directory GROUP BY city_id),
city_region AS (SELECT city_id, min(region_name) AS region_name FROM city_directory GROUP BY city_id),
state_region AS (SELECT code AS state_code, min(region) AS region_name FROM state_directory GROUP BY code),
regions AS (
    SELECT c.region_name, s.yr,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students s LEFT JOIN city_region c ON s.city_id = c.city_id
    GROUP BY c.region_name, s.yr
), nation AS (
    SELECT yr, 100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS national_rate
    FROM students GROUP BY yr
), states AS (
    SELECT c.state_code, s.yr,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students s LEFT JOIN city_state c ON s.city_id = c.city_id
    GROUP BY c.state_code, s.yr
), spread AS (
    SELECT r.region_name, s.yr, count(*) AS states, min(s.weighted_rate) AS min_state_rate,
           max(s.weighted_rate) AS max_state_rate
    FROM states s JOIN state_region r ON s.state_code = r.state_code
    WHERE s.weighted_rate IS NOT NULL
    GROUP BY r.region_name, s.yr
)
SELECT g.region_name, g.yr, g.weighted_rate, n.national_rate,
       g.weighted_rate - n.national_rate AS gap_to_national,
       coalesce(p.states, 0) AS states, p.min_state_rate, p.max_state_rate,
       p.max_state_rate - p.min_state_rate AS spread
FROM regions g
LEFT JOIN nation n ON g.yr = n.yr
LEFT JOIN spread p ON g.region_name = p.region_name AND g.yr = p.yr
WHERE g.region_name IS NOT NULL
