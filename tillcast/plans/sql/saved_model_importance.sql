WITH listed AS (
    SELECT model_id, unnest(feature_names) AS feature, (generate_subscripts(feature_names, 1) - 1)::INT AS feature_position
    FROM saved_models
), scored AS (
    SELECT model_id, feature, feature_position, count(gain) AS n_splits, coalesce(avg(gain), 0) AS score
    FROM listed LEFT JOIN model_nodes USING (model_id, feature) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature)::INT AS rank
FROM (
    SELECT * EXCLUDE (score), coalesce(score / nullif(sum(score) OVER (PARTITION BY model_id), 0), 0) AS importance
    FROM scored
)
