SELECT order_item_id, coalesce(COLUMNS(* EXCLUDE (order_item_id))::VARCHAR, '')
FROM (SELECT * RENAME (full_name AS customer_name) FROM {stored_lines})
