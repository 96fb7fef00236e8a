SELECT DISTINCT ON (order_id) *
FROM {dedup_business_key}
ORDER BY order_id, (clean_email IS NOT NULL, clean_phone IS NOT NULL, row_seq) DESC
