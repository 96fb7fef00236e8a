SELECT order_item_id, copy_kind, order_id AS source_order_id, f.* EXCLUDE (order_item_id)
FROM {flatten_export} f, unnest(['original', 'resend']) AS kinds(copy_kind)
WHERE copy_kind = 'original' OR (order_item_id % 25 + 25) % 25 < 2
