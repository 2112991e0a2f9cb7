SELECT sale_id, sale_date,
       CASE WHEN sales_rep IS NOT NULL THEN avg(sales_amount) OVER (
           PARTITION BY sales_rep ORDER BY sale_date ROWS UNBOUNDED PRECEDING EXCLUDE GROUP
       ) END AS rep_past_mean,
       CASE WHEN product_category IS NOT NULL THEN avg(sales_amount) OVER (
           PARTITION BY product_category ORDER BY sale_date ROWS UNBOUNDED PRECEDING EXCLUDE GROUP
       ) END AS category_past_mean,
       CASE WHEN product_id IS NOT NULL THEN avg(sales_amount) OVER earlier END AS past_mean_7,
       CASE WHEN product_id IS NOT NULL THEN stddev_samp(sales_amount) OVER earlier END AS past_std_7
FROM {{recorded_sales}}
WHERE sale_date IS NOT NULL
WINDOW earlier AS (PARTITION BY product_id ORDER BY sale_date, sale_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
