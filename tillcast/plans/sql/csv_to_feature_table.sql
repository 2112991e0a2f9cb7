WITH sales AS (SELECT *, {'file_id': file_id, 'line_no': line_no} AS sale_id FROM {{sales_csv_ingest}})
SELECT sale_id.file_id AS file_id, sale_id.line_no AS line_no, * EXCLUDE (sale_id) FROM {{feature_rows}}
