WITH features AS {{feature_table_build}}, cells AS (
    FROM (
        SELECT sales_amount, COLUMNS(* EXCLUDE (anchor, sale_id, product_id, sale_date, sales_amount, dummies))::DOUBLE
        FROM (SELECT 1 AS anchor) LEFT JOIN features ON true
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sales_amount))))
)
SELECT feature, count(value) AS n_rows, avg(value) AS mean, stddev_samp(value) AS std,
       CASE WHEN min(value) < max(value) AND min(sales_amount) < max(sales_amount)
            THEN corr(value, sales_amount) END AS correlation
FROM cells GROUP BY feature
