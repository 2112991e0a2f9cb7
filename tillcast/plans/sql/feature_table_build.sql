WITH sales AS {{recorded_sales}} FROM {{feature_rows}}
