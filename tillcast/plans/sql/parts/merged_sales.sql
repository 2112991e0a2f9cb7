SELECT * FROM {{recorded_sales}} WHERE sale_id NOT IN (SELECT sale_id FROM sale_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM {{latest_versions}}
