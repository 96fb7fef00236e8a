-- One respelled line per stored order, with its drifting copies.
SELECT row_number() OVER (ORDER BY order_item_id, turn) AS row_seq, copy_kind,
       if(copy_kind = 'rekeyed', (500000000000000000 + row_seq)::VARCHAR, order_id) AS order_id,
       v.customer_name, if(turn > 0 AND order_item_id % 7 = 0, 'N/A', v.email) AS email, phone,
       v.city, v.state, v.product_name, v.category, unit_price,
       if(turn > 0 AND order_item_id % 11 = 0, '', quantity) AS quantity, order_date, v.status
FROM (SELECT DISTINCT ON (order_id) * FROM {flatten_export} ORDER BY order_id, order_item_id)
JOIN {vary_text} v USING (order_item_id)
JOIN (VALUES (0, 'original', 1, 1), (1, 'resend', 25, 2), (2, 'rekeyed', 625, 25))
    AS kinds(turn, copy_kind, modulus, below)
    ON (order_item_id % modulus + modulus) % modulus < below
