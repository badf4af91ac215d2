-- Least-squares weighted-rate trend per city, projected to 2030.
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
), city_rates AS (
    SELECT city_id, yr, count(*) AS students, count(*) FILTER (WHERE passed) AS passed,
           100.0 * count(*) FILTER (WHERE passed) / count(*) AS rate,
           100.0 * (CAST(CAST(sum(CASE WHEN passed THEN wd ELSE 0 END) AS VARCHAR) AS DOUBLE)
                    / CAST(CAST(sum(wd) AS VARCHAR) AS DOUBLE)) AS weighted_rate
    FROM students GROUP BY city_id, yr
), sums AS (
    -- exact sums: years centred on 2000, rates as DECIMAL(24, 17) of their shortest text
    SELECT city_id, CAST(count(*) AS DOUBLE) AS n, CAST(count(DISTINCT yr) AS INTEGER) AS years_used,
           CAST(sum(yr - 2000) AS DOUBLE) AS sx,
           CAST(sum((yr - 2000) * (yr - 2000)) AS DOUBLE) AS sxx,
           CAST(CAST(sum(CAST(CAST(weighted_rate AS VARCHAR) AS DECIMAL(24, 17))) AS VARCHAR) AS DOUBLE) AS sy,
           CAST(CAST(sum(CAST(CAST(weighted_rate AS VARCHAR) AS DECIMAL(24, 17))
                         * CAST(yr - 2000 AS DECIMAL(3, 0))) AS VARCHAR) AS DOUBLE) AS sxy
    FROM city_rates WHERE city_id IS NOT NULL AND weighted_rate IS NOT NULL
    GROUP BY city_id
), fit AS (
    SELECT city_id, years_used, n, sx, sy, (n * sxy - sx * sy) / (n * sxx - sx * sx) AS slope
    FROM sums WHERE years_used >= 2
), line AS (
    SELECT city_id, years_used, slope, (sy - slope * sx) / n - slope * CAST(2000 AS DOUBLE) AS intercept
    FROM fit
)
SELECT city_id, years_used, slope, intercept, intercept + slope * 2030 AS projected_2030
FROM line
