SELECT order_id,
       CASE WHEN bool_or(fate = 'kept') THEN 'loaded'
            WHEN bool_and(fate = 'quarantined') THEN 'quarantined'
            ELSE 'merged' END AS outcome,
       first(final_order_id ORDER BY fate <> 'kept', fate = 'quarantined', row_seq)
           AS final_order_id,
       count(*) AS row_count
FROM {row_lineage} JOIN {standardize_orders} USING (row_seq)
WHERE order_id IS NOT NULL
GROUP BY order_id
