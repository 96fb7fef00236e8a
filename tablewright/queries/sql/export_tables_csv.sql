SELECT table_name, [coalesce(field, '') FOR field IN fields] AS fields
FROM (
    SELECT 'stored_customers' AS table_name,
           [customer_id::VARCHAR, full_name, email, phone, city, state, identity_key] AS fields
    FROM stored_customers
    UNION ALL
    SELECT 'stored_products',
           [product_id::VARCHAR, product_name, category, unit_price::VARCHAR, product_key]
    FROM stored_products
    UNION ALL
    SELECT 'stored_orders', [order_id::VARCHAR, customer_id::VARCHAR, order_date::VARCHAR, status]
    FROM stored_orders
    UNION ALL
    SELECT 'stored_order_items',
           [order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR,
            unit_price::VARCHAR]
    FROM stored_order_items
)
