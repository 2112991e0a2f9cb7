-- The leaf that each row of the enclosing "inputs" (row_key, model_id, a sale and its lags) reaches in every tree.
WITH RECURSIVE feature_values AS (
    FROM (
        SELECT row_key, model_id, quantity_sold::DOUBLE AS quantity_sold, unit_cost, unit_price, discount,
               month(sale_date)::DOUBLE AS month, (isodow(sale_date) - 1)::DOUBLE AS day_of_week,
               sales_amount_lag_1, quantity_sold_lag_1, sales_amount_lag_7,
               (region IS NOT DISTINCT FROM 'North')::DOUBLE AS region_North,
               (region IS NOT DISTINCT FROM 'South')::DOUBLE AS region_South,
               (region IS NOT DISTINCT FROM 'West')::DOUBLE AS region_West
        FROM inputs
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_key, model_id))))
), walk AS (
    SELECT row_key, model_id, tree_no, node_no FROM inputs JOIN model_nodes USING (model_id) WHERE node_no = 1
    UNION ALL
    SELECT row_key, model_id, tree_no, 2 * node_no + (NOT coalesce(value < node_value, missing_left))::INT
    FROM walk
    LEFT JOIN model_nodes USING (model_id, tree_no, node_no)
    LEFT JOIN feature_values USING (row_key, model_id, feature)
    WHERE feature IS NOT NULL
)
SELECT row_key, model_id, tree_no, node_value
FROM walk JOIN model_nodes USING (model_id, tree_no, node_no)
WHERE feature IS NULL
