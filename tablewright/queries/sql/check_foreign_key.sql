SELECT table_name, 'foreign_key' AS rule_name, column_name,
       coalesce(sum(orphan_rows), 0)::BIGINT AS violations
FROM (VALUES
    ('stored_orders', 'customer_id'), ('stored_order_items', 'order_id'),
    ('stored_order_items', 'product_id')
) AS declared(table_name, column_name)
LEFT JOIN {check_foreign_keys} USING (table_name, column_name)
GROUP BY ALL
