FROM {{merged_sales}}
