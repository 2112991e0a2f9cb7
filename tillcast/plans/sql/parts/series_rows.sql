-- The rows of the enclosing "sales" with their place in the series, lags, rolling statistics and completeness.
WITH windowed AS (
    SELECT sale_id,
           row_number() OVER series - 1 AS series_position,
           lag(sales_amount, 1) OVER series AS sales_amount_lag_1,
           lag(quantity_sold::DOUBLE, 1) OVER series AS quantity_sold_lag_1,
           lag(sales_amount, 7) OVER series AS sales_amount_lag_7,
           lag(quantity_sold::DOUBLE, 7) OVER series AS quantity_sold_lag_7,
           lag(sales_amount, 30) OVER series AS sales_amount_lag_30,
           lag(quantity_sold::DOUBLE, 30) OVER series AS quantity_sold_lag_30,
           lag(sales_amount, 90) OVER series AS sales_amount_lag_90,
           lag(quantity_sold::DOUBLE, 90) OVER series AS quantity_sold_lag_90,
           count(sales_amount) OVER frame AS n_values,
           avg(sales_amount) OVER frame AS sales_amount_rolling_mean_7,
           stddev_samp(sales_amount) OVER frame AS sales_amount_rolling_std_7
    FROM sales
    WHERE product_id IS NOT NULL
    WINDOW series AS (PARTITION BY product_id ORDER BY sale_date NULLS LAST, sale_id),
           frame AS (PARTITION BY product_id ORDER BY sale_date NULLS LAST, sale_id ROWS 6 PRECEDING)
)
SELECT *,
       coalesce(unit_price <> 0, false) AND sale_date IS NOT NULL AND sales_rep IS NOT NULL
       AND product_category IS NOT NULL
       AND sales_amount + quantity_sold + unit_cost + discount + sales_amount_lag_1 + quantity_sold_lag_1
           + sales_amount_lag_7 + quantity_sold_lag_7 + sales_amount_lag_30 + quantity_sold_lag_30
           + sales_amount_lag_90 + quantity_sold_lag_90 IS NOT NULL AS complete
FROM sales LEFT JOIN windowed USING (sale_id)
