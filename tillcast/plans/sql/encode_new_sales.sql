WITH lookups AS {{fitted_lookups}}, fed AS {{deliveries}}, cells AS (
    SELECT delivery_id, sales_amount, quantity_sold, column_name, level, kind, value,
           list_position(['region', 'customer_type', 'payment_method', 'sales_channel'], column_name) AS place
    FROM (FROM fed UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (region, customer_type, payment_method, sales_channel, sales_rep, product_category)))
    LEFT JOIN lookups USING (column_name, level)
)
SELECT delivery_id, sale_id, sales_rep_encoded, product_category_encoded,
       coalesce(sales_amount > (SELECT value FROM lookups WHERE column_name = 'sales_amount'), false)::INT
           AS high_value_sale,
       coalesce(quantity_sold > (SELECT value FROM lookups WHERE column_name = 'quantity_sold'), false)::INT
           AS bulk_purchase,
       coalesce(dummies, []) AS dummies, coalesce(unseen, []) AS unseen
FROM fed JOIN (
    SELECT delivery_id,
           max(value) FILTER (column_name = 'sales_rep') AS sales_rep_encoded,
           max(value) FILTER (column_name = 'product_category') AS product_category_encoded,
           list(column_name || '_' || level ORDER BY place) FILTER (kind = 'dummy' AND value > 0) AS dummies,
           list(column_name ORDER BY column_name) FILTER (level IS NOT NULL AND kind IS NULL) AS unseen
    FROM cells GROUP BY delivery_id
) USING (delivery_id)
