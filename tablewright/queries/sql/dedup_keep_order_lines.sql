SELECT order_id, product_key, row_number() OVER (PARTITION BY order_id ORDER BY row_seq) AS line_no,
       row_seq, clean_quantity, clean_unit_price
FROM (
    SELECT * FROM {dedup_business_key}
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_key
        ORDER BY clean_email IS NULL, clean_phone IS NULL, row_seq DESC) = 1
)
