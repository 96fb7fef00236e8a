WITH claims(entity_key, attribute_name, claim) AS (
    SELECT clean_email, 'phone', clean_phone FROM {standardize_orders}
    UNION ALL SELECT clean_email, 'city', lower(clean_city) FROM {standardize_orders}
    UNION ALL SELECT clean_email, 'state', clean_state FROM {standardize_orders}
    UNION ALL SELECT product_key, 'category', clean_category FROM {standardize_orders}
    UNION ALL SELECT product_key, 'unit_price', clean_unit_price::VARCHAR FROM {standardize_orders}
)
SELECT entity_key, attribute_name, count(*) AS value_count, sum(n)::BIGINT AS row_count,
       (sum(n) - max(n))::BIGINT AS minority_rows
FROM (SELECT *, count(*) AS n FROM claims WHERE entity_key <> '' AND claim <> '' GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
