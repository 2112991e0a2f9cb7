WITH compared AS (
    SELECT received_at::DATE - unnest(range(7))::INT AS label, actual, prediction
    FROM {{stream_score_sales}} JOIN (SELECT DISTINCT delivery_id, received_at FROM sale_feed) USING (delivery_id)
    WHERE actual IS NOT NULL
)
SELECT label AS window_start, n_rows, bias, mae, rmse FROM {{metrics_by_label}}
