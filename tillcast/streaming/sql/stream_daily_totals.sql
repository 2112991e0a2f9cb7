SELECT product_id, sale_date, count(*) AS n_sales, coalesce(sum(sales_amount), 0) AS total_amount,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity
FROM {{latest_versions}} WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
