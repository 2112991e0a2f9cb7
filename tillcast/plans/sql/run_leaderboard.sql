SELECT run_id, experiment, product_id, mae, mse, rmse, r2, mape,
       row_number() OVER (PARTITION BY experiment, product_id ORDER BY rmse, started_at DESC, run_id)::INT AS rank
FROM {{finished_runs}}
