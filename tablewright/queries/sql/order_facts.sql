SELECT order_id, (identity_key, order_date, status, product_key, quantity, unit_price) AS facts
FROM {normalize_orders}
