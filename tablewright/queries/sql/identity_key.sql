SELECT row_seq, coalesce(clean_email, clean_phone, lower(raw_name)) AS identity_key
FROM {standardize_orders}
