-- The feature table of the enclosing "sales".
SELECT sale_id, product_id, sale_date, sales_amount, quantity_sold, unit_cost, unit_price, discount,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month, quarter(sale_date)::INT AS quarter,
       week(sale_date)::INT AS week, day(sale_date)::INT AS day, (isodow(sale_date) - 1)::INT AS day_of_week,
       dayofyear(sale_date)::INT AS day_of_year,
       COLUMNS('_lag_|_rolling_'),
       list_filter([
           CASE WHEN region > min(region) OVER () THEN 'region_' || region END,
           CASE WHEN customer_type > min(customer_type) OVER () THEN 'customer_type_' || customer_type END,
           CASE WHEN payment_method > min(payment_method) OVER () THEN 'payment_method_' || payment_method END,
           CASE WHEN sales_channel > min(sales_channel) OVER () THEN 'sales_channel_' || sales_channel END
       ], lambda dummy: dummy IS NOT NULL) AS dummies,
       avg(sales_amount) OVER (PARTITION BY sales_rep) AS sales_rep_encoded,
       avg(sales_amount) OVER (PARTITION BY product_category) AS product_category_encoded,
       sales_amount * quantity_sold AS revenue,
       (unit_price - unit_cost) / unit_price AS profit_margin,
       sales_amount * discount AS discount_amount,
       sales_amount - sales_amount * discount AS net_revenue,
       (sales_amount > (SELECT median(sales_amount) FROM sales))::INT AS high_value_sale,
       (quantity_sold > (SELECT median(quantity_sold) FROM sales))::INT AS bulk_purchase,
       (isodow(sale_date) >= 6)::INT AS is_weekend,
       (day(sale_date) >= 25)::INT AS is_month_end,
       (day(sale_date) >= 25 AND month(sale_date) % 3 = 0)::INT AS is_quarter_end,
       row_number() OVER (ORDER BY sale_date NULLS LAST, product_id NULLS LAST, sale_id) - 1 AS time_index
FROM {{series_rows}}
QUALIFY complete
