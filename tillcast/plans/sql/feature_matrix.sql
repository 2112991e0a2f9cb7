WITH kept AS (
    SELECT coalesce(list(column_name || '_' || level ORDER BY
               list_position(['region', 'customer_type', 'payment_method', 'sales_channel'], column_name), value),
           []) AS levels
    FROM {{fitted_lookups}} WHERE kind = 'dummy' AND value > 0
)
SELECT sale_id, row_number() OVER (ORDER BY time_index) - 1 AS position, sales_amount AS label,
       [quantity_sold, unit_cost, unit_price, discount, year, month, quarter, week, day, day_of_week, day_of_year,
        sales_amount_lag_1, quantity_sold_lag_1, sales_amount_lag_7, quantity_sold_lag_7, sales_amount_lag_30,
        quantity_sold_lag_30, sales_amount_lag_90, quantity_sold_lag_90, sales_amount_rolling_mean_7,
        sales_amount_rolling_std_7]
       || [list_contains(dummies, level)::DOUBLE FOR level IN levels]
       || [sales_rep_encoded, product_category_encoded, revenue, profit_margin, discount_amount, net_revenue,
           high_value_sale, bulk_purchase, is_weekend, is_month_end, is_quarter_end, time_index] AS features
FROM {{feature_table_build}}, kept
