SELECT request_id, step, error, as_of + nullif(step, 0) AS forecast_date, path[step] AS predicted_sales,
       0.9 * path[step] AS lower_bound, 1.1 * path[step] AS upper_bound, avg_prediction, total_prediction, growth_rate
FROM (SELECT *, unnest(coalesce(generate_series(1, len(path)), [0]))::INT AS step FROM {{answered_forecast_requests}})
