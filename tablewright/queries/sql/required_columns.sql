SELECT table_name, unnest(required) AS column_name
FROM (VALUES
    ('stored_customers', ['customer_id', 'full_name', 'identity_key']),
    ('stored_products', ['product_id', 'product_name', 'category', 'unit_price', 'product_key']),
    ('stored_orders', ['order_id', 'customer_id', 'order_date', 'status']),
    ('stored_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
) AS declared(table_name, required)
