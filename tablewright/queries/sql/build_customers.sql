SELECT row_number() OVER (ORDER BY row_seq) AS customer_id,
       upper(raw_name[:1]) || lower(raw_name[2:]) AS full_name,
       clean_email AS email, clean_phone AS phone, clean_city AS city, clean_state AS state,
       identity_key
FROM {latest_per_entity}
