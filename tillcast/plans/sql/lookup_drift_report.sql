WITH sales AS (
    SELECT *, true AS is_fed FROM {{latest_versions}}
    UNION ALL BY NAME
    SELECT *, false AS is_fed FROM {{recorded_sales}}
)
SELECT column_name, level,
       count(*) FILTER (is_fed) AS n_fed, avg(sales_amount) FILTER (is_fed) AS fed_mean,
       count(*) FILTER (NOT is_fed) AS n_history, avg(sales_amount) FILTER (NOT is_fed) AS history_mean,
       n_history = 0 AS is_unseen
FROM sales
UNPIVOT (level FOR column_name IN (region, customer_type, payment_method, sales_channel, sales_rep, product_category))
GROUP BY column_name, level
HAVING n_fed > 0
