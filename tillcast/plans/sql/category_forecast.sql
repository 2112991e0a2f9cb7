WITH sales AS {{dated_amounts}}, products AS (
    SELECT avg(sales_amount) AS base, unnest(range(30)) AS i,
           last(product_category ORDER BY sale_date, sale_id) FILTER (product_category IS NOT NULL) AS category
    FROM sales GROUP BY product_id
), summed AS (
    SELECT category, (i + 1)::INT AS step, count(*) AS n_products,
           sum(base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7)) AS predicted_sales
    FROM products WHERE category IS NOT NULL GROUP BY ALL
)
SELECT category AS product_category, step, (SELECT max(sale_date) FROM sales) + step AS forecast_date, n_products,
       predicted_sales, 0.9 * predicted_sales AS lower_bound, 1.1 * predicted_sales AS upper_bound
FROM summed
