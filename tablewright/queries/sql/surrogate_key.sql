SELECT row_number() OVER (ORDER BY row_seq) AS surrogate_id, row_seq, order_id
FROM {rebuild_staging}
