WITH log AS (FROM predict_requests), judged AS (
    SELECT *, CASE WHEN regexp_full_match(quantity_text, '-?[0-9]+') THEN try_cast(quantity_text AS BIGINT) END AS units,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN product IS NULL THEN 'bad_product'
                WHEN coalesce(region_text, '') NOT LIKE '"%' THEN 'bad_region'
                WHEN units IS NULL THEN 'bad_quantity' END AS error
    FROM {{request_members}}
)
SELECT request_id, CASE WHEN error IS NULL THEN product END AS product_id,
       CASE WHEN error IS NULL THEN json_extract_string(region_text, '$') END AS region,
       CASE WHEN error IS NULL THEN units END AS quantity, error
FROM judged
