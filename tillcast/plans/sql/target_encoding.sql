SELECT sale_id,
       CASE WHEN sales_rep IS NOT NULL THEN avg(sales_amount) OVER (PARTITION BY sales_rep) END AS sales_rep_encoded,
       CASE WHEN product_category IS NOT NULL THEN avg(sales_amount) OVER (PARTITION BY product_category) END
           AS product_category_encoded
FROM {{recorded_sales}}
