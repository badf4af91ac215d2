-- What a region's gap to the nation owes to its mix of networks and to results within each.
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
), city_region AS (SELECT city_id, min(region_name) AS region_name FROM city_directory GROUP BY city_id), placed AS (
    SELECT c.region_name, s.yr, lower(trim(s.network)) AS network,
           CAST(CAST(wd AS VARCHAR) AS DOUBLE) AS w, passed
    FROM students s LEFT JOIN city_region c ON s.city_id = c.city_id
    WHERE wd IS NOT NULL
), nation AS (
    SELECT yr, network, sum(w) / sum(sum(w)) OVER (PARTITION BY yr) AS share,
           100.0 * coalesce(sum(w) FILTER (WHERE passed), 0) / sum(w) AS rate
    FROM placed GROUP BY yr, network
), region AS (
    SELECT region_name, yr, network, sum(w) / sum(sum(w)) OVER (PARTITION BY region_name, yr) AS share,
           100.0 * coalesce(sum(w) FILTER (WHERE passed), 0) / sum(w) AS rate
    FROM placed WHERE region_name IS NOT NULL GROUP BY region_name, yr, network
), pairs AS (
    SELECT k.region_name, n.yr, n.network, n.share AS n_share, n.rate AS n_rate,
           CASE WHEN r.region_name IS NULL THEN 0 ELSE r.share END AS r_share,
           CASE WHEN r.region_name IS NULL THEN n.rate ELSE r.rate END AS r_rate
    FROM (SELECT DISTINCT region_name, yr FROM region) k
    JOIN nation n ON n.yr = k.yr
    LEFT JOIN region r ON r.region_name = k.region_name AND r.yr = n.yr AND r.network IS NOT DISTINCT FROM n.network
)
SELECT region_name, yr, network, (r_share - n_share) * (r_rate + n_rate) / 2 AS share_effect,
       (r_rate - n_rate) * (r_share + n_share) / 2 AS rate_effect
FROM pairs
