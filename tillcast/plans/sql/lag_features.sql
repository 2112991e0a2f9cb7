SELECT sale_id, product_id, sale_date, series_position, COLUMNS('_lag_') FROM {{recorded_series}}
