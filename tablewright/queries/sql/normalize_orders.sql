SELECT order_id, order_date, status, customer_id, full_name, email, phone, city, state, identity_key,
       product_id, product_name, category, p.unit_price AS list_price, product_key,
       order_item_id, quantity, i.unit_price
FROM {build_orders}
JOIN {build_customers} USING (customer_id)
JOIN {build_order_items} i USING (order_id)
JOIN {build_products} p USING (product_id)
