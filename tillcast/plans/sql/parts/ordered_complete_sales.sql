SELECT *, CASE WHEN position < n * 4 // 5 THEN 'train' ELSE 'test' END AS side
FROM (
    SELECT *, row_number() OVER (ORDER BY sale_date, product_id, sale_id) - 1 AS position, count(*) OVER () AS n
    FROM {{recorded_series}}
    WHERE complete
)
