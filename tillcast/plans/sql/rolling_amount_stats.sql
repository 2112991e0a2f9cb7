SELECT sale_id, product_id, coalesce(n_values, 0)::INT AS n_values, COLUMNS('_rolling_') FROM {{recorded_series}}
