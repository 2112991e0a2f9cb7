WITH sales AS {{merged_sales}} FROM {{feature_rows}}
