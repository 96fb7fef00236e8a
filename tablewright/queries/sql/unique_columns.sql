FROM (VALUES
    ('stored_customers', 'customer_id'), ('stored_customers', 'email'),
    ('stored_customers', 'identity_key'), ('stored_products', 'product_id'),
    ('stored_products', 'product_key'), ('stored_orders', 'order_id'),
    ('stored_order_items', 'order_item_id')
) AS keys(table_name, column_name)
