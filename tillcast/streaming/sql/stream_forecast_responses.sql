SELECT request_id, error IS NULL AS success, error, len(path)::INT AS days, avg_prediction, total_prediction, growth_rate
FROM {{answered_forecast_requests}}
