WITH checked AS (
    SELECT sale_id,
           COLUMNS(typed.* EXCLUDE (sale_id, sale_date, region_and_sales_rep)) IS NULL AS 'missing_\0',
           date_text IS NULL AS missing_sale_date,
           date_text IS NOT NULL AND sale_date IS NULL AS invalid_date,
           unit_price = 0 AS zero_price,
           sales_amount <= 0 AS non_positive_amount,
           discount NOT BETWEEN 0 AND 1 AS discount_out_of_range
    FROM (SELECT 1)
    LEFT JOIN {{recorded_sales}} AS typed ON true
    LEFT JOIN (SELECT sale_id, sale_date AS date_text FROM sale_history) USING (sale_id)
)
SELECT check_name, count(sale_id) FILTER (failed) AS n_failed, n_failed / nullif(count(sale_id), 0) AS failed_share,
       min(sale_id) FILTER (failed) AS first_sale_id
FROM checked UNPIVOT INCLUDE NULLS (failed FOR check_name IN (COLUMNS(* EXCLUDE (sale_id))))
GROUP BY check_name
