SELECT * FROM run_metrics
WHERE isfinite(metric_value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, metric_value DESC) = 1
