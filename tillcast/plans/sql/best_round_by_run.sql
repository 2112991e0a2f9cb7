SELECT run_id, count(*) AS n_steps, first(step ORDER BY metric_value, step) AS best_step, min(metric_value) AS best_rmse,
       max(step) AS last_step, arg_max(metric_value, step) AS last_rmse,
       100 * (last_rmse - best_rmse) / nullif(best_rmse, 0) AS excess_pct
FROM {{run_points}} WHERE metric = 'train_rmse' GROUP BY run_id
