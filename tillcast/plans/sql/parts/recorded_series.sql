WITH sales AS {{recorded_sales}} FROM {{series_rows}}
