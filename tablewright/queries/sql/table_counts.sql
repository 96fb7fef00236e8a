SELECT (SELECT count(*) FROM stored_customers) AS customer_rows,
       (SELECT count(*) FROM stored_products) AS product_rows,
       (SELECT count(*) FROM stored_orders) AS order_rows,
       (SELECT count(*) FROM stored_order_items) AS item_rows
