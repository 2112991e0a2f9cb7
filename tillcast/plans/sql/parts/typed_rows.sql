-- The rows of the enclosing "raw" with invalid dates and non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND sale_date NOT LIKE '%/0000'
         THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sale_date,
    CASE WHEN isfinite(sales_amount) THEN sales_amount END AS sales_amount,
    CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
    CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
    CASE WHEN isfinite(discount) THEN discount END AS discount)
FROM raw
