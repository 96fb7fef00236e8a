SELECT s.order_id, row_seq, identity_key, order_date AS raw_date,
       CASE WHEN regexp_full_match(coalesce(order_date, ''), '[\s\v]*') THEN 'missing'
            WHEN regexp_full_match(order_date,
                '[\s\v]*(\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/(\d\d|\d{4}))[\s\v]*')
            THEN 'impossible'
            ELSE 'unknown_layout' END AS reason
FROM {rebuild_staging} s JOIN raw_orders USING (row_seq)
WHERE clean_order_date IS NULL
