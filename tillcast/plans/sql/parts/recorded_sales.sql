WITH raw AS (FROM sale_history) FROM {{typed_rows}}
