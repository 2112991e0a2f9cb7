WITH daily AS (
    SELECT product_id, sale_date, count(*) AS n_sales, coalesce(sum(sales_amount), 0) AS total_amount,
           coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity
    FROM {{recorded_sales}} WHERE product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
), aged AS (
    SELECT *, sale_date - min(sale_date) OVER (PARTITION BY product_id) AS age FROM daily
), paired AS (
    SELECT today.*, today.age - earlier.age AS gap, earlier.total_amount AS amount
    FROM aged AS today JOIN aged AS earlier
        ON today.product_id = earlier.product_id AND today.age - earlier.age BETWEEN 0 AND 90
)
SELECT product_id, sale_date, n_sales, total_amount, total_quantity,
       CASE WHEN age >= 1 THEN coalesce(sum(amount) FILTER (gap = 1), 0) END AS amount_lag_1d,
       CASE WHEN age >= 7 THEN coalesce(sum(amount) FILTER (gap = 7), 0) END AS amount_lag_7d,
       CASE WHEN age >= 30 THEN coalesce(sum(amount) FILTER (gap = 30), 0) END AS amount_lag_30d,
       CASE WHEN age >= 90 THEN coalesce(sum(amount) FILTER (gap = 90), 0) END AS amount_lag_90d,
       sum(amount) FILTER (gap < 7) / least(age + 1, 7) AS mean_7d
FROM paired GROUP BY product_id, sale_date, n_sales, total_amount, total_quantity, age
