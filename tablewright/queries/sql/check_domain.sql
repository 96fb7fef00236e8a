SELECT 'stored_orders' AS table_name, 'domain' AS rule_name, 'status' AS column_name,
       coalesce(sum(row_count), 0)::BIGINT AS violations
FROM {check_status_domain}
