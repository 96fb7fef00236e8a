SELECT row_seq, order_id, identity_key, product_key, c.id AS customer_id, p.id AS product_id,
       c.id IS NOT NULL AND p.id IS NOT NULL AS linked,
       CASE WHEN s.linked OR c.id IS NULL OR p.id IS NULL THEN NULL
            WHEN s.product_id IS NOT NULL THEN 1 ELSE 2 END AS release_no
FROM {stream_link_dimensions} s
LEFT JOIN (SELECT identity_key, min(customer_id) AS id FROM {upsert_customers} GROUP BY 1) c
    USING (identity_key)
LEFT JOIN (SELECT product_key, min(product_id) AS id FROM {upsert_products} GROUP BY 1) p
    USING (product_key)
