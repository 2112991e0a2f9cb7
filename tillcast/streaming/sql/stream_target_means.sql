WITH sales AS {{merged_sales}}
SELECT column_name, level, count(*) AS n_rows, avg(sales_amount) AS mean_amount
FROM sales UNPIVOT (level FOR column_name IN (sales_rep, product_category))
WHERE sales_amount IS NOT NULL GROUP BY ALL
