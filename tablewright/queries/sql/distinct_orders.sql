SELECT DISTINCT * FROM stored_orders
