SELECT 'stored_orders' AS table_name, 'customer_id' AS column_name, customer_id AS missing_id,
       count(*) AS orphan_rows
FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'stored_order_items', 'order_id', order_id, count(*)
FROM stored_order_items ANTI JOIN stored_orders USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'stored_order_items', 'product_id', product_id, count(*)
FROM stored_order_items ANTI JOIN stored_products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
