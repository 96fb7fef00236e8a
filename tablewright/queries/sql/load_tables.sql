SELECT count(*) FILTER (table_name = 'stored_customers') AS customer_rows,
       count(*) FILTER (table_name = 'stored_products') AS product_rows,
       count(*) FILTER (table_name = 'stored_orders') AS order_rows,
       count(*) FILTER (table_name = 'stored_order_items') AS item_rows
FROM {stored_verdicts}
WHERE reason IS NULL
