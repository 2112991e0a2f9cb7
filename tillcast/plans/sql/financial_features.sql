SELECT sale_id, sales_amount * quantity_sold AS revenue,
       (unit_price - unit_cost) / nullif(unit_price, 0) AS profit_margin,
       sales_amount * discount AS discount_amount, sales_amount - discount_amount AS net_revenue
FROM {{recorded_sales}}
