SELECT sale_id, sale_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       quarter(sale_date)::INT AS quarter, week(sale_date)::INT AS week, day(sale_date)::INT AS day,
       (isodow(sale_date) - 1)::INT AS day_of_week, dayofyear(sale_date)::INT AS day_of_year,
       coalesce(isodow(sale_date) >= 6, false)::INT AS is_weekend,
       coalesce(day(sale_date) >= 25, false)::INT AS is_month_end,
       coalesce(day(sale_date) >= 25 AND month(sale_date) % 3 = 0, false)::INT AS is_quarter_end
FROM {{recorded_sales}}
