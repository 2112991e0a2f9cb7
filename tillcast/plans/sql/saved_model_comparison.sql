WITH inputs AS (
    SELECT *, sale_id AS row_key, unnest((SELECT list(model_id) FROM saved_models)) AS model_id
    FROM {{ordered_complete_sales}} WHERE side = 'test'
), compared AS (SELECT model_id AS label, sales_amount AS actual, prediction FROM {{predicted_inputs}})
SELECT label AS model_id, n_rows, mae, mse, rmse, r2, mape, row_number() OVER (ORDER BY rmse, label)::INT AS rank
FROM {{metrics_by_label}}
