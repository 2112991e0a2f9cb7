WITH inputs AS {{holdout_inputs}}, staged AS (
    SELECT model_id, tree_no,
           base_score + sum(node_value) OVER (PARTITION BY row_key ORDER BY tree_no) - sales_amount AS error
    FROM {{leaves_reached}} JOIN inputs USING (row_key, model_id) JOIN saved_models USING (model_id)
)
SELECT *, row_number() OVER (ORDER BY rmse, step) = 1 AS is_best
FROM (SELECT model_id, tree_no AS step, sqrt(avg(error ** 2)) AS rmse FROM staged GROUP BY ALL)
