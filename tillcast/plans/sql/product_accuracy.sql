WITH compared AS (
    SELECT product_id AS label, sales_amount AS actual, prediction
    FROM {{scored_sales}} WHERE product_id IS NOT NULL AND sales_amount IS NOT NULL
)
SELECT label AS product_id, n_rows, mae, mse, rmse, r2, mape, n_in_band FROM {{metrics_by_label}}
