WITH sales AS {{recorded_sales}}, based AS (
    SELECT *, CASE WHEN product_id IS NULL THEN (SELECT avg(sales_amount) FROM sales) ELSE own_base END AS base
    FROM {{forecast_request_parse}}
    LEFT JOIN (SELECT product_id, avg(sales_amount) AS own_base FROM sales GROUP BY product_id) USING (product_id)
), projected AS (
    SELECT request_id, as_of, coalesce(error, CASE WHEN base IS NULL THEN 'no_history' END) AS error,
           CASE WHEN base IS NOT NULL
                THEN [base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7) FOR i IN range(days)] END AS path
    FROM based
)
SELECT *, list_avg(path) AS avg_prediction, list_sum(path) AS total_prediction,
       100 * (path[-1] - path[1]) / nullif(path[1], 0) AS growth_rate
FROM projected
