-- Clean city indicators: directory-supplied columns dropped, one row per
-- key (highest revised rate), enriched with name, state and region.
WITH dim AS (SELECT city_id, name AS city_name, state_code, state_name, region_name FROM city_directory),
fact AS (
    SELECT city_id, yr, network, grade, rate, mean_score, n_students FROM city_indicators
    QUALIFY row_number() OVER (
        PARTITION BY city_id, yr, network, grade
        ORDER BY rate DESC NULLS LAST, mean_score DESC NULLS LAST, n_students DESC NULLS LAST) = 1
)
SELECT f.*, d.city_name, d.state_code, d.state_name, d.region_name
FROM fact f LEFT JOIN dim d ON f.city_id = d.city_id
