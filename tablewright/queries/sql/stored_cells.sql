-- Every value of the four stored tables as text, nulls included.
SELECT 'stored_customers' AS table_name, *
FROM (SELECT customer_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'stored_products', *
FROM (SELECT product_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'stored_orders', *
FROM (SELECT order_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT 'stored_order_items', *
FROM (SELECT order_item_id AS row_id, COLUMNS(*)::VARCHAR FROM stored_order_items)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
