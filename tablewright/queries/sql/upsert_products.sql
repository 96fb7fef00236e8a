WITH incoming AS (
    SELECT coalesce(matched, (SELECT coalesce(max(product_id), 0) FROM stored_products)
                    + row_number() OVER (PARTITION BY matched ORDER BY product_key)) AS product_id,
           n.* EXCLUDE (product_id)
    FROM {build_products} n
    LEFT JOIN (SELECT product_key, min(product_id) AS matched FROM stored_products GROUP BY 1)
        USING (product_key)
)
SELECT m.*, CASE WHEN s.product_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (FROM incoming UNION ALL FROM stored_products ANTI JOIN incoming USING (product_id)) m
LEFT JOIN stored_products s ON s.product_id = m.product_id
