FROM {{deliveries}}
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, delivery_id DESC) = 1
