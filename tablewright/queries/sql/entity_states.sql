-- Each customer, product and order of a build under its natural key, with the compared values.
SELECT 'customer' AS entity, identity_key AS entity_key, [full_name, email, phone, city, state] AS content
FROM {build_customers}
UNION ALL
SELECT 'product', product_key, [product_name, category, unit_price::VARCHAR] FROM {build_products}
UNION ALL
SELECT 'order', order_id::VARCHAR,
       [identity_key, order_date::VARCHAR, status, product_key, quantity::VARCHAR, unit_price::VARCHAR]
FROM {normalize_orders}
