-- The rows that break no rule, each with the earliest row of its sale and its own value.
SELECT * EXCLUDE (reasons),
       min(row_seq) OVER (
           PARTITION BY coalesce(clean_email, raw_name), product_key, clean_order_date, clean_quantity
       ) AS sale_seq,
       clean_quantity * clean_unit_price::DECIMAL(38, 2) AS amount
FROM {judged_rows}
WHERE reasons IS NULL
