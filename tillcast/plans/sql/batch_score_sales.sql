SELECT sale_id, product_id, model_id, prediction FROM {{scored_sales}}
