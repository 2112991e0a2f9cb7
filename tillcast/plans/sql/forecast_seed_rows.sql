FROM {{feature_table_build}}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, sale_id DESC) = 1
