-- Top-level event fields the declared seven-field schema does not name.
WITH lines AS (
    SELECT file_name, unnest(string_split(body, chr(10))) AS line FROM event_files
), keys AS (
    SELECT file_name, unnest(CASE WHEN json_valid(line) THEN
        CASE WHEN json_type(line) = 'OBJECT' THEN list_distinct(json_keys(line)) END END) AS field
    FROM lines
)
SELECT field, count(*) AS events, count(DISTINCT file_name) AS files FROM keys
WHERE field NOT IN ('student_id', 'city_id', 'yr', 'network', 'score', 'weight', 'event_ts')
GROUP BY field
