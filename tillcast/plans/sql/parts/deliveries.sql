WITH raw AS (SELECT DISTINCT ON (delivery_id) * FROM sale_feed) FROM {{typed_rows}}
