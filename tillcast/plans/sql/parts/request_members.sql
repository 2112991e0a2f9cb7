-- Each distinct call of the enclosing "log" with the members that requests use, as JSON text.
WITH bodies AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM log
), members AS (
    SELECT request_id, key, arg_max(coalesce(value::VARCHAR, 'null'), id) AS text
    FROM bodies, json_each(object) GROUP BY ALL
)
SELECT request_id, received_at, object IS NOT NULL AS is_object,
       max(text) FILTER (key = 'days') AS days_text,
       max(text) FILTER (key = 'product_id') AS product_text,
       max(text) FILTER (key = 'region') AS region_text,
       max(text) FILTER (key = 'quantity') AS quantity_text,
       CASE WHEN regexp_full_match(product_text, '-?[0-9]+|"[0-9]+"')
            THEN try_cast(trim(product_text, '"') AS BIGINT) END AS product
FROM bodies LEFT JOIN members USING (request_id)
GROUP BY request_id, received_at, object
