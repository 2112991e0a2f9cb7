WITH errors AS (
    SELECT product_id, count(*) AS n_rows,
           sqrt(avg((sales_amount - COLUMNS('sales_amount_(lag_.*)')) ** 2)) AS 'rmse_\1'
    FROM {{recorded_series}} WHERE complete GROUP BY product_id
)
SELECT *, CASE least(rmse_lag_1, rmse_lag_7, rmse_lag_30, rmse_lag_90)
          WHEN rmse_lag_1 THEN 1 WHEN rmse_lag_7 THEN 7 WHEN rmse_lag_30 THEN 30 ELSE 90 END AS best_lag
FROM errors
