SELECT features.* REPLACE (series_position AS time_index)
FROM {{feature_table_build}} AS features JOIN {{recorded_series}} AS series USING (sale_id)
WHERE features.product_id = 1055
