-- Single results under the smallest place that hides each among at least ten of its year.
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
), places AS (
    SELECT city_id, min(state_code) AS state_code, min(region_name) AS region_name
    FROM city_directory GROUP BY city_id
), placed AS (
    SELECT s.*, p.state_code, p.region_name FROM students s LEFT JOIN places p ON s.city_id = p.city_id
), school_level AS (
    SELECT *, school_id IS NOT NULL AND count(*) OVER (PARTITION BY yr, school_id) >= 10 AS by_school FROM placed
), city_level AS (
    SELECT *, city_id IS NOT NULL AND count(*) OVER (PARTITION BY yr, city_id) >= 10 AS by_city FROM (SELECT * FROM school_level WHERE NOT by_school)
), state_level AS (
    SELECT *, state_code IS NOT NULL AND count(*) OVER (PARTITION BY yr, state_code) >= 10 AS by_state FROM (SELECT * FROM city_level WHERE NOT by_city)
), region_level AS (
    SELECT *, region_name IS NOT NULL AND count(*) OVER (PARTITION BY yr, region_name) >= 10 AS by_region FROM (SELECT * FROM state_level WHERE NOT by_state)
), nation_level AS (
    SELECT *, TRUE AND count(*) OVER (PARTITION BY yr, CAST(NULL AS VARCHAR)) >= 10 AS by_nation FROM (SELECT * FROM region_level WHERE NOT by_region)
)
SELECT yr, 'school' AS level, school_id AS place, score, weight, passed FROM school_level WHERE by_school
UNION ALL
SELECT yr, 'city' AS level, city_id AS place, score, weight, passed FROM city_level WHERE by_city
UNION ALL
SELECT yr, 'state' AS level, state_code AS place, score, weight, passed FROM state_level WHERE by_state
UNION ALL
SELECT yr, 'region' AS level, region_name AS place, score, weight, passed FROM region_level WHERE by_region
UNION ALL
SELECT yr, 'nation' AS level, NULL AS place, score, weight, passed FROM nation_level WHERE by_nation
