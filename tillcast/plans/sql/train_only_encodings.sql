WITH complete AS {{ordered_complete_sales}}
SELECT sale_id, side,
       avg(sales_amount) FILTER (side = 'train') OVER (PARTITION BY sales_rep) AS sales_rep_encoded,
       avg(sales_amount) FILTER (side = 'train') OVER (PARTITION BY product_category) AS product_category_encoded,
       coalesce(sales_amount > (SELECT median(sales_amount) FROM complete WHERE side = 'train'), false)::INT
           AS high_value_sale,
       coalesce(quantity_sold > (SELECT median(quantity_sold) FROM complete WHERE side = 'train'), false)::INT
           AS bulk_purchase
FROM complete
