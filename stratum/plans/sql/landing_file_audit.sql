-- Per landed file: non-blank lines, lines that are not one JSON object, and
-- files carrying a byte-identical body.
WITH lines AS (
    SELECT file_name, unnest(string_split(body, chr(10))) AS line FROM event_files
), per_file AS (
    SELECT file_name,
           count(*) FILTER (WHERE trim(line) <> '') AS lines,
           count(*) FILTER (WHERE trim(line) <> '' AND NOT coalesce(
               CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)) AS bad_lines
    FROM lines GROUP BY file_name
), same AS (SELECT body, count(*) AS same_body_files FROM event_files GROUP BY body)
SELECT f.file_name, f.landed_at, p.lines, p.bad_lines, s.same_body_files
FROM event_files f JOIN per_file p ON f.file_name = p.file_name JOIN same s ON f.body = s.body
