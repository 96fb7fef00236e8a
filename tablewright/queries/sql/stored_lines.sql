-- Each stored item whose order, customer and product exist, with their details.
SELECT order_item_id, order_id, full_name, email, phone, city, state, product_name, category,
       i.unit_price, quantity, order_date, status
FROM stored_order_items i
JOIN {distinct_orders} USING (order_id)
JOIN stored_customers USING (customer_id)
JOIN stored_products USING (product_id)
