-- Per UTC landing date: files, events, late events (over 24 h) and the largest lag in hours.
WITH lines AS (
    SELECT file_name, landed_at, unnest(string_split(body, chr(10))) AS line FROM event_files
), ts AS (
    SELECT file_name, landed_at,
           CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN
               CASE WHEN json_type(line, '$.event_ts') = 'VARCHAR' THEN json_extract_string(line, '$.event_ts') END
           END END AS ts_text
    FROM lines
), ev AS (
    SELECT file_name, landed_at,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN epoch_us(landed_at) - epoch_us(CAST(ts_text AS TIMESTAMPTZ)) END AS lag_us
    FROM ts
), per_file AS (
    SELECT file_name, any_value(landed_at) AS landed_at, count(lag_us) AS events,
           count(*) FILTER (WHERE lag_us > 86400000000) AS late_events, max(lag_us) AS max_lag_us
    FROM ev GROUP BY file_name
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, count(*) AS files,
       sum(events) AS events, sum(late_events) AS late_events, max(max_lag_us) / 3600000000.0 AS max_lag_hours
FROM per_file GROUP BY 1
