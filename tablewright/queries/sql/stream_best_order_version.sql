SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS version_count
FROM {stage_table@order_feed}
ORDER BY order_id, (clean_email IS NOT NULL, clean_phone IS NOT NULL, row_seq) DESC
