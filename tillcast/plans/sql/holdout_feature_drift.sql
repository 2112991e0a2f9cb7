WITH sided AS (
    SELECT * EXCLUDE (sale_id, product_id, sale_date, sales_amount, dummies),
           row_number() OVER (ORDER BY time_index) <= count(*) OVER () * 4 // 5 AS trains
    FROM {{feature_table_build}}
), cells AS (
    FROM (SELECT trains, COLUMNS(* EXCLUDE (trains))::DOUBLE FROM sided)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (trains))))
), trained AS (
    SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_std, min(value) AS low, max(value) AS high
    FROM cells WHERE trains GROUP BY feature
)
SELECT feature, train_mean, train_std, avg(value) AS holdout_mean,
       (holdout_mean - train_mean) / nullif(train_std, 0) AS shift,
       count(*) AS n_holdout, count(*) FILTER (value NOT BETWEEN low AND high) AS n_outside
FROM cells JOIN trained USING (feature)
WHERE NOT trains
GROUP BY feature, train_mean, train_std
