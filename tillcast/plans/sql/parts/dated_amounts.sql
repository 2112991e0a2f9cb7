FROM {{recorded_sales}} WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND sales_amount IS NOT NULL
