WITH inputs AS (SELECT *, sale_id AS row_key, {{newest_model}} AS model_id FROM {{recorded_series}})
FROM {{predicted_inputs}}
