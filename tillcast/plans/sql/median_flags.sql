WITH sales AS {{recorded_sales}}
SELECT sale_id,
       (SELECT median(sales_amount) FROM sales) AS amount_median,
       (SELECT median(quantity_sold) FROM sales) AS quantity_median,
       coalesce(sales_amount > (SELECT median(sales_amount) FROM sales), false)::INT AS high_value_sale,
       coalesce(quantity_sold > (SELECT median(quantity_sold) FROM sales), false)::INT AS bulk_purchase
FROM sales
