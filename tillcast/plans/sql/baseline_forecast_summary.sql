WITH products AS (
    SELECT product_id, unnest([7, 30, 90]) AS days, avg(sales_amount) AS base
    FROM {{recorded_sales}} WHERE product_id IS NOT NULL AND sales_amount IS NOT NULL GROUP BY product_id
)
SELECT product_id, days, base, list_avg(path) AS avg_prediction, list_sum(path) AS total_prediction,
       100 * (path[-1] - path[1]) / nullif(path[1], 0) AS growth_rate
FROM (SELECT *, [base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7) FOR i IN range(days)] AS path FROM products)
