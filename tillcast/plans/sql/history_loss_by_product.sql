SELECT product_id, count(*) AS n_sales, count(*) FILTER (series_position < 90) AS n_warm_up,
       count(*) FILTER (series_position >= 90 AND NOT complete) AS n_incomplete,
       count(*) FILTER (complete) AS n_kept, min(sale_date) FILTER (complete) AS first_kept_date, n_kept = 0 AS vanishes
FROM {{recorded_series}} WHERE product_id IS NOT NULL GROUP BY product_id
