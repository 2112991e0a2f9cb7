SELECT file_id, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       sum(sales_amount) AS total_amount, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM (FROM {{sales_csv_ingest}} UNION ALL BY NAME FROM {{csv_rejected_lines}})
GROUP BY file_id
