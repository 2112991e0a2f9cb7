WITH sales AS {{merged_sales}}, afterwards AS {{series_rows}}, differing AS (
    SELECT sale_id, COLUMNS('_lag_') FROM afterwards
    EXCEPT
    SELECT sale_id, COLUMNS('_lag_') FROM {{recorded_series}}
)
SELECT sale_id, product_id,
       CASE WHEN sale_id IN (SELECT sale_id FROM sale_history) THEN 'updated' ELSE 'inserted' END AS change,
       COLUMNS('_lag_')
FROM afterwards WHERE sale_id IN (SELECT sale_id FROM differing)
