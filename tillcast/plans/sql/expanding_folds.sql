SELECT fold::INT AS fold, sale_id, position,
       CASE WHEN position < n - (6 - fold) * (n // 6) THEN 'train' ELSE 'validate' END AS role
FROM (SELECT *, unnest(range(1, 6)) AS fold FROM {{ordered_complete_sales}})
WHERE n >= 6 AND position < n - (5 - fold) * (n // 6)
