SELECT *, CASE WHEN delivery_id IS NULL THEN 'kept'
               WHEN sale_id IN (SELECT sale_id FROM sale_history) THEN 'updated' ELSE 'inserted' END AS action
FROM {{merged_sales}}
