SELECT * EXCLUDE (file_name, line, reason) REPLACE (
    try_cast(product_id AS BIGINT) AS product_id,
    try_strptime(sale_date, '%m/%d/%Y')::DATE AS sale_date,
    try_cast(sales_amount AS DOUBLE) AS sales_amount,
    try_cast(quantity_sold AS BIGINT) AS quantity_sold,
    try_cast(unit_cost AS DOUBLE) AS unit_cost,
    try_cast(unit_price AS DOUBLE) AS unit_price,
    try_cast(discount AS DOUBLE) AS discount)
FROM {{judged_csv_lines}} WHERE reason IS NULL
