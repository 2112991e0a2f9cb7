WITH log AS (FROM forecast_requests), judged AS (
    SELECT *, received_at::DATE AS as_of,
           CASE WHEN days_text IS NULL THEN 30
                WHEN regexp_full_match(days_text, '-?[0-9]+') THEN try_cast(days_text AS BIGINT) END AS horizon,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN horizon IS NULL OR horizon NOT BETWEEN 1 AND DATE '9999-12-31' - as_of THEN 'bad_days'
                WHEN product_text <> 'null' AND product IS NULL THEN 'bad_product' END AS error
    FROM {{request_members}}
)
SELECT request_id, as_of, CASE WHEN error IS NULL THEN horizon END::INT AS days,
       CASE WHEN error IS NULL THEN product END AS product_id, error
FROM judged
