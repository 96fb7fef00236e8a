SELECT * FROM stored_order_items WHERE quantity < 1
