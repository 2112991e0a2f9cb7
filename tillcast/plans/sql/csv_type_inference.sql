WITH cells AS (
    SELECT file_id, position::INT AS position, header[position] AS column_name,
           coalesce(line_no > 1 AND line <> '' AND len(texts) <= len(header), false) AS usable,
           CASE WHEN usable THEN texts[position] END AS text
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM {{split_csv_lines}})
), counted AS (
    SELECT file_id, position, column_name, count(*) FILTER (usable) AS n_rows, count(text) AS n_values,
           count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) AS n_integers,
           count(*) FILTER (regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND isfinite(try_cast(text AS DOUBLE))) AS n_decimals
    FROM cells GROUP BY ALL
)
SELECT file_id, position, column_name,
       CASE WHEN n_rows = 0 OR n_decimals < n_values THEN 'string'
            WHEN n_integers = n_rows THEN 'bigint' ELSE 'double' END AS inferred_type,
       n_rows, n_rows - n_values AS n_missing
FROM counted
