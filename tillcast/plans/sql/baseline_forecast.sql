WITH products AS (
    SELECT product_id, avg(sales_amount) AS base, max(sale_date) AS as_of FROM {{recorded_sales}} GROUP BY product_id
)
SELECT product_id, (i + 1)::INT AS step, as_of + step AS forecast_date,
       base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7) AS predicted_sales,
       0.9 * predicted_sales AS lower_bound, 1.1 * predicted_sales AS upper_bound
FROM (SELECT *, unnest(range(30)) AS i FROM products)
WHERE product_id IS NOT NULL AND base IS NOT NULL AND as_of IS NOT NULL
