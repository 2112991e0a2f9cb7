WITH requests AS (
    SELECT *, (SELECT model_id FROM saved_models WHERE saved_at <= received_at
               ORDER BY saved_at DESC, model_id DESC LIMIT 1) AS model_id
    FROM {{predict_request_parse}} JOIN (SELECT DISTINCT request_id, received_at FROM predict_requests) USING (request_id)
), inputs AS (
    SELECT sales.* REPLACE (requests.region AS region, quantity AS quantity_sold), request_id AS row_key, model_id
    FROM requests JOIN {{recorded_series}} AS sales
        ON sales.product_id = requests.product_id AND sale_date < received_at::DATE
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sale_date DESC, sale_id DESC) = 1
)
SELECT request_id, prediction IS NOT NULL AS success,
       coalesce(error, CASE WHEN requests.model_id IS NULL THEN 'no_model' WHEN NOT success THEN 'no_history' END)
           AS error,
       answers.model_id, sale_id, prediction, CASE WHEN success THEN 'USD' END AS currency
FROM requests LEFT JOIN {{predicted_inputs}} AS answers ON row_key = request_id
