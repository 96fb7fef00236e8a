SELECT row_seq, order_id, identity_key, product_key, min(customer_id) AS customer_id,
       min(product_id) AS product_id, count(customer_id) > 0 AND count(product_id) > 0 AS linked
FROM {stage_table@order_feed}
JOIN {identity_key@order_feed} USING (row_seq)
LEFT JOIN stored_customers USING (identity_key)
LEFT JOIN stored_products USING (product_key)
GROUP BY row_seq, order_id, identity_key, product_key
