-- Every non-empty data line with its fields as text and the reason to reject it.
WITH bound AS (
    SELECT *,
           texts[list_position(header, 'Product_ID')] AS product_id,
           texts[list_position(header, 'Sale_Date')] AS sale_date,
           texts[list_position(header, 'Sales_Rep')] AS sales_rep,
           texts[list_position(header, 'Region')] AS region,
           texts[list_position(header, 'Sales_Amount')] AS sales_amount,
           texts[list_position(header, 'Quantity_Sold')] AS quantity_sold,
           texts[list_position(header, 'Product_Category')] AS product_category,
           texts[list_position(header, 'Unit_Cost')] AS unit_cost,
           texts[list_position(header, 'Unit_Price')] AS unit_price,
           texts[list_position(header, 'Customer_Type')] AS customer_type,
           texts[list_position(header, 'Discount')] AS discount,
           texts[list_position(header, 'Payment_Method')] AS payment_method,
           texts[list_position(header, 'Sales_Channel')] AS sales_channel,
           texts[list_position(header, 'Region_and_Sales_Rep')] AS region_and_sales_rep
    FROM {{split_csv_lines}} WHERE line_no > 1 AND line <> ''
)
SELECT * EXCLUDE (header, texts), CASE
    WHEN texts IS NULL THEN 'broken_quoting'
    WHEN len(texts) > len(header) THEN 'too_many_fields'
    WHEN list_contains([
        regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        FOR text IN [product_id, quantity_sold] IF text IS NOT NULL
    ] || [
        regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        FOR text IN [sales_amount, unit_cost, unit_price, discount] IF text IS NOT NULL
    ], false) THEN 'bad_number'
    WHEN sale_date IS NOT NULL AND (
        NOT regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        OR sale_date LIKE '%/0000' OR try_strptime(sale_date, '%m/%d/%Y') IS NULL
    ) THEN 'bad_date'
END AS reason
FROM bound
