WITH complete AS {{ordered_complete_sales}}, compared AS (
    SELECT unnest(['lag_1', 'lag_7', 'lag_30', 'lag_90', 'train_mean']) AS label, sales_amount AS actual,
           unnest([sales_amount_lag_1, sales_amount_lag_7, sales_amount_lag_30, sales_amount_lag_90,
                   (SELECT avg(sales_amount) FROM complete WHERE side = 'train')]) AS prediction
    FROM complete WHERE side = 'test' AND n >= 2
)
SELECT label AS predictor, n_rows, mae, mse, rmse, r2, mape FROM {{metrics_by_label}}
