SELECT * REPLACE (
    if((row_seq % 100 + 100) % 100 < 3, '', phone) AS phone,
    if((row_seq % 101 + 101) % 101 < 2, 'N/A', email) AS email,
    if((row_seq % 199 + 199) % 199 < 3, '', quantity) AS quantity)
FROM raw_orders
