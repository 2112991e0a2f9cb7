WITH inputs AS {{holdout_inputs}}, predicted AS {{predicted_inputs}}, compared AS (
    SELECT {'dimension': dimension, 'level': level} AS label, sales_amount AS actual, prediction
    FROM predicted UNPIVOT (level FOR dimension IN (region, sales_channel, product_category, sales_rep))
)
SELECT label.*, n_rows, bias, mae, rmse FROM {{metrics_by_label}}
