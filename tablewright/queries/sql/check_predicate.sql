SELECT 'stored_order_items' AS table_name, 'positive' AS rule_name, 'quantity' AS column_name,
       count(*) AS violations
FROM {check_positive_quantity}
