WITH sales AS (FROM {{merged_sales}} WHERE product_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT product_id, series_position + 1 AS n_sales, sale_id, sale_date, COLUMNS('_lag_|_rolling_')
FROM {{series_rows}}
QUALIFY series_position = max(series_position) OVER (PARTITION BY product_id)
