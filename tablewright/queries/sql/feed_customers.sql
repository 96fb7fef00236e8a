-- The customer records that the whole feed leads to, without their ids.
SELECT DISTINCT ON (identity_key)
       upper(raw_name[:1]) || lower(raw_name[2:]) AS full_name, clean_email AS email,
       clean_phone AS phone, clean_city AS city, clean_state AS state, identity_key
FROM {stage_table@order_feed} JOIN {identity_key@order_feed} USING (row_seq)
ORDER BY identity_key, order_id DESC, row_seq DESC
