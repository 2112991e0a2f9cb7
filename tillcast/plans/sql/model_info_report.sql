SELECT model_id, model_type, booster, len(feature_names)::INT AS n_features, n_estimators, max_depth, learning_rate,
       saved_at::DATE AS training_date,
       (SELECT count(*) FROM model_nodes WHERE model_id = models.model_id AND feature IS NULL) AS n_leaves,
       (SELECT count(DISTINCT feature) FROM model_nodes WHERE model_id = models.model_id)::INT AS n_split_features,
       model_id = {{newest_model}} AS is_current
FROM saved_models AS models
