WITH dated AS (FROM {{recorded_series}} WHERE sale_date IS NOT NULL), placed AS (
    SELECT fed.*, last_position
    FROM {{deliveries}} AS fed
    ASOF LEFT JOIN (SELECT product_id, sale_date, max(series_position) AS last_position FROM dated GROUP BY ALL) AS days
        ON fed.product_id = days.product_id AND fed.sale_date > days.sale_date
), inputs AS (
    SELECT placed.*, delivery_id AS row_key, {{newest_model}} AS model_id, previous.sales_amount AS sales_amount_lag_1,
           previous.quantity_sold::DOUBLE AS quantity_sold_lag_1, seventh.sales_amount AS sales_amount_lag_7
    FROM placed
    LEFT JOIN dated AS previous ON previous.product_id = placed.product_id AND previous.series_position = last_position
    LEFT JOIN dated AS seventh ON seventh.product_id = placed.product_id AND seventh.series_position = last_position - 6
)
SELECT delivery_id, sale_id, model_id, sales_amount AS actual, prediction FROM {{predicted_inputs}}
