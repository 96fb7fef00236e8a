SELECT row_seq,
       CASE WHEN regexp_full_match(r.order_id, ' *\d{1,18} *')
            THEN try_cast(r.order_id AS BIGINT) END AS order_id,
       trim(customer_name, ' ') AS raw_name,
       nullif(nullif(lower(trim(email, ' ')), ''), 'n/a') AS clean_email,
       nullif(regexp_extract(regexp_replace(phone, '\D', '', 'g'), '^1?(\d{10})$', 1), '')
           AS clean_phone,
       trim(city, ' ') AS clean_city,
       upper(trim(state, ' ')) AS clean_state,
       replace(trim(product_name, ' '), '  ', ' ') AS raw_product_name,
       lower(raw_product_name) AS product_key,
       upper(trim(category, ' ')[:1]) || lower(trim(category, ' ')[2:]) AS clean_category,
       clean_unit_price,
       clean_quantity,
       clean_order_date,
       coalesce(known.word, 'Pending') AS clean_status
FROM {raw_orders} r
JOIN {parse_amounts} USING (row_seq)
JOIN {parse_order_dates} USING (row_seq)
LEFT JOIN {allowed_statuses} known ON lower(known.word) = lower(trim(r.status, ' '))
