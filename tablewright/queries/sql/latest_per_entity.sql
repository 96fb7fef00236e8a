SELECT DISTINCT ON (identity_key) * FROM {rebuild_staging} ORDER BY identity_key, order_id DESC
