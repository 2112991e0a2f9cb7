-- The rows of the enclosing "inputs" with their model's prediction.
SELECT inputs.*, base_score + coalesce(leaves, 0) AS prediction
FROM inputs
JOIN saved_models USING (model_id)
LEFT JOIN (SELECT row_key, model_id, sum(node_value) AS leaves FROM {{leaves_reached}} GROUP BY ALL)
    USING (row_key, model_id)
