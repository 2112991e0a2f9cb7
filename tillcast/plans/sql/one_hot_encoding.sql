WITH kept AS (
    SELECT coalesce(list_sort(list_distinct(list(COLUMNS('^(region|customer_type|payment_method|sales_channel)$'))))[2:],
                    []) AS '\1_levels'
    FROM sale_history
)
SELECT sale_id,
       [region IS NOT DISTINCT FROM level FOR level IN region_levels] AS region_dummies,
       [customer_type IS NOT DISTINCT FROM level FOR level IN customer_type_levels] AS customer_type_dummies,
       [payment_method IS NOT DISTINCT FROM level FOR level IN payment_method_levels] AS payment_method_dummies,
       [sales_channel IS NOT DISTINCT FROM level FOR level IN sales_channel_levels] AS sales_channel_dummies
FROM sale_history, kept
