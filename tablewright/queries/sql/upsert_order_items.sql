WITH lines AS (
    SELECT row_seq, order_id, min(product_id) AS product_id, clean_quantity AS quantity,
           clean_unit_price AS unit_price
    FROM {rebuild_staging} JOIN {upsert_products} USING (product_key)
    GROUP BY row_seq, order_id, clean_quantity, clean_unit_price
), incoming AS (
    SELECT coalesce(matched, (SELECT coalesce(max(order_item_id), 0) FROM stored_order_items)
                    + row_number() OVER (PARTITION BY matched ORDER BY row_seq)) AS order_item_id,
           lines.* EXCLUDE (row_seq)
    FROM lines
    LEFT JOIN (
        SELECT order_id, product_id, min(order_item_id) AS matched FROM stored_order_items GROUP BY ALL
    ) USING (order_id, product_id)
)
SELECT m.*, CASE WHEN s.order_item_id IS NULL THEN 'inserted'
                 WHEN m IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (FROM incoming UNION ALL FROM stored_order_items ANTI JOIN incoming USING (order_item_id)) m
LEFT JOIN stored_order_items s ON s.order_item_id = m.order_item_id
