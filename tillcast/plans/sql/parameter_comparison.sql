SELECT coalesce([entry.value FOR entry IN params IF entry.name = 'n_estimators'][1], 'default') AS n_estimators,
       coalesce([entry.value FOR entry IN params IF entry.name = 'max_depth'][1], 'default') AS max_depth,
       coalesce([entry.value FOR entry IN params IF entry.name = 'learning_rate'][1], 'default') AS learning_rate,
       count(*) AS n_runs, avg(rmse) AS mean_rmse, stddev_pop(rmse) AS std_rmse, min(rmse) AS best_rmse,
       first(run_id ORDER BY rmse, run_id) AS best_run_id
FROM {{finished_runs}} GROUP BY 1, 2, 3
