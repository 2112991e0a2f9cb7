SELECT sale_id, sale_date, position, n * 4 // 5 AS split_position, side FROM {{ordered_complete_sales}}
