SELECT * FROM training_runs JOIN (
    SELECT run_id,
           max(metric_value) FILTER (metric = 'MAE') AS mae,
           max(metric_value) FILTER (metric = 'MSE') AS mse,
           max(metric_value) FILTER (metric = 'RMSE') AS rmse,
           max(metric_value) FILTER (metric = 'R2') AS r2,
           max(metric_value) FILTER (metric = 'MAPE') AS mape
    FROM {{run_points}} WHERE step = 0 GROUP BY run_id
) USING (run_id)
WHERE status = 'FINISHED' AND rmse IS NOT NULL
