SELECT *, sale_id AS row_key, {{newest_model}} AS model_id FROM {{ordered_complete_sales}} WHERE side = 'test'
