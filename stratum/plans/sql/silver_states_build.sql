-- Clean state indicators: directory-supplied columns dropped, one row per
-- key (highest revised rate), enriched with name and region.
WITH dim AS (SELECT code AS state_code, name AS state_name, region FROM state_directory),
fact AS (
    SELECT state_code, yr, network, grade, rate, mean_score, n_students FROM state_indicators
    QUALIFY row_number() OVER (
        PARTITION BY state_code, yr, network, grade
        ORDER BY rate DESC NULLS LAST, mean_score DESC NULLS LAST, n_students DESC NULLS LAST) = 1
)
SELECT f.*, d.state_name, d.region FROM fact f LEFT JOIN dim d ON f.state_code = d.state_code
