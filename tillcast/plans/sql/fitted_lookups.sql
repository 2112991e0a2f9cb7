WITH sales AS {{recorded_sales}}
SELECT column_name, level, 'dummy' AS kind,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::DOUBLE AS value, count(*) AS n_rows
FROM sales UNPIVOT (level FOR column_name IN (region, customer_type, payment_method, sales_channel))
GROUP BY column_name, level
UNION ALL
SELECT column_name, level, 'mean', avg(sales_amount), count(sales_amount)
FROM sales UNPIVOT (level FOR column_name IN (sales_rep, product_category))
GROUP BY column_name, level
UNION ALL
SELECT 'sales_amount', 'all', 'median', median(sales_amount), count(sales_amount) FROM sales
UNION ALL
SELECT 'quantity_sold', 'all', 'median', median(quantity_sold), count(quantity_sold) FROM sales
