WITH inputs AS (
    SELECT sales.*, sale_id AS row_key, model_id
    FROM {{recorded_series}} AS sales JOIN saved_models ON saved_at < sale_date::TIMESTAMP
    WHERE sales_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY saved_at DESC, model_id DESC) = 1
), compared AS (
    SELECT {'month_start': date_trunc('month', sale_date)::DATE, 'model_id': model_id} AS label,
           sales_amount AS actual, prediction
    FROM {{predicted_inputs}}
)
SELECT label.*, n_rows, bias, mae, rmse FROM {{metrics_by_label}}
