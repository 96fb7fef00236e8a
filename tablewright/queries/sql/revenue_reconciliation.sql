WITH sorted AS (
    SELECT row_seq, clean_quantity * clean_unit_price::DECIMAL(38, 2) AS amount,
           CASE fate WHEN 'first_pass' THEN if(order_id = final_order_id, 'resent', 'rekeyed')
                     WHEN 'second_pass' THEN 'id_conflict' ELSE fate END AS bucket
    FROM {row_lineage} JOIN {standardize_orders} USING (row_seq)
)
SELECT bucket, count(row_seq) AS row_count, coalesce(sum(amount), 0) AS amount
FROM unnest(['quarantined', 'resent', 'rekeyed', 'id_conflict', 'kept']) AS buckets(bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY bucket
