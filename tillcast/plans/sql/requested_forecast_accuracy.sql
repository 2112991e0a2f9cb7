WITH sales AS (FROM {{recorded_sales}} WHERE sale_date IS NOT NULL AND sales_amount IS NOT NULL), daily AS (
    SELECT product_id, sale_date, sum(sales_amount) AS total, count(*) AS n
    FROM sales WHERE product_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, sale_date, sum(sales_amount), count(*) FROM sales GROUP BY sale_date
), paired AS (
    SELECT request_id, requests.product_id, sale_date - as_of - 1 AS i,
           CASE WHEN i BETWEEN 0 AND days - 1 THEN total / n END AS actual,
           sum(total) FILTER (sale_date <= as_of) OVER (PARTITION BY request_id)
               / sum(n) FILTER (sale_date <= as_of) OVER (PARTITION BY request_id) AS base
    FROM {{forecast_request_parse}} AS requests JOIN daily ON daily.product_id IS NOT DISTINCT FROM requests.product_id
    WHERE error IS NULL
)
SELECT request_id, product_id, base, count(actual)::INT AS n_days, avg(abs(forecast - actual)) AS mae,
       count(*) FILTER (actual BETWEEN 0.9 * forecast AND 1.1 * forecast)::INT AS n_in_band
FROM (SELECT *, base * (1 + 0.01 * i) + 1000 * sin(2 * pi() * i / 7) AS forecast FROM paired)
WHERE base IS NOT NULL GROUP BY ALL
