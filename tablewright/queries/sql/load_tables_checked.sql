SELECT *, max(violations) OVER () = 0 AS loaded
FROM (
    SELECT table_name, 'not_null' AS rule_name, column_name,
           coalesce(sum(row_count), 0)::BIGINT AS violations
    FROM {required_columns} LEFT JOIN {check_not_null} USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, 'unique', column_name, coalesce(sum(row_count - 1), 0)::BIGINT
    FROM {unique_columns} LEFT JOIN {check_unique} USING (table_name, column_name) GROUP BY ALL
    UNION ALL FROM {check_domain}
    UNION ALL FROM {check_predicate}
    UNION ALL FROM {check_foreign_key}
)
