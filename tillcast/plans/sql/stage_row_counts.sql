WITH members AS (
    SELECT 'raw' AS stage, sale_id, product_id, sale_date FROM {{recorded_sales}}
    UNION ALL
    SELECT unnest(['cleaned', side]), sale_id, product_id, sale_date FROM {{ordered_complete_sales}}
)
SELECT stage, count(sale_id) AS n_rows, count(DISTINCT product_id) AS n_products,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       CASE WHEN stage <> 'raw'
            THEN (SELECT 33 + count(*) FROM {{fitted_lookups}} WHERE kind = 'dummy' AND value > 0) END::INT AS n_features
FROM (SELECT unnest(['raw', 'cleaned', 'train', 'test']) AS stage) LEFT JOIN members USING (stage)
GROUP BY stage
