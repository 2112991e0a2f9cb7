WITH sales AS (SELECT *, sale_date - max(sale_date) OVER () + 29 AS i FROM {{dated_amounts}}), compared AS (
    SELECT {'product_id': product_id, 'base': base} AS label, actual,
           base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7) AS prediction
    FROM (SELECT product_id, avg(sales_amount) AS base FROM sales WHERE i < 0 GROUP BY ALL)
    JOIN (SELECT product_id, i, avg(sales_amount) AS actual FROM sales WHERE i >= 0 GROUP BY ALL) USING (product_id)
)
SELECT label.*, n_rows::INT AS n_days, mae, rmse, n_in_band::INT AS n_in_band FROM {{metrics_by_label}}
