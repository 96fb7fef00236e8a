SELECT customer_id, full_name, count(DISTINCT order_id) AS order_count,
       count(order_item_id) AS line_items, coalesce(sum(amount), 0) AS revenue,
       min(nullif(order_date, DATE '1900-01-01')) AS first_order_date,
       max(nullif(order_date, DATE '1900-01-01')) AS last_order_date
FROM stored_customers
LEFT JOIN {distinct_orders} USING (customer_id)
LEFT JOIN {valued_items} USING (order_id)
GROUP BY ALL
