SELECT sale_id, product_id, sale_date,
       row_number() OVER (ORDER BY sale_date NULLS LAST, product_id NULLS LAST, sale_id) - 1 AS time_index
FROM {{recorded_sales}}
