-- Every line of every export with its header and its values, which are null as a whole if the quoting is broken.
WITH files AS (
    SELECT file_id, file_name, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM sale_exports WHERE content <> ''
), lines AS (
    SELECT file_id, file_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
)
SELECT file_id, file_name, line_no, line, header, [
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN field END
    FOR field IN fields
] AS texts
FROM split JOIN (SELECT file_id, coalesce(fields, []) AS header FROM split WHERE line_no = 1) USING (file_id)
