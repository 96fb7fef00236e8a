WITH incoming AS (
    SELECT coalesce(matched, (SELECT coalesce(max(customer_id), 0) FROM stored_customers)
                    + row_number() OVER (PARTITION BY matched ORDER BY n.customer_id)) AS customer_id,
           n.* EXCLUDE (customer_id)
    FROM {build_customers} n
    LEFT JOIN (SELECT identity_key, min(customer_id) AS matched FROM stored_customers GROUP BY 1)
        USING (identity_key)
)
SELECT m.*, CASE WHEN s.customer_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (FROM incoming UNION ALL FROM stored_customers ANTI JOIN incoming USING (customer_id)) m
LEFT JOIN stored_customers s ON s.customer_id = m.customer_id
