WITH sales AS (
    SELECT * FROM {judged_rows}
    QUALIFY row_seq = min(row_seq) OVER (
        PARTITION BY coalesce(clean_email, raw_name), product_key, clean_order_date, clean_quantity)
), remaining AS (
    SELECT * FROM sales
    QUALIFY order_id IS NULL OR row_seq = arg_max(
        row_seq, (clean_email IS NOT NULL, clean_phone IS NOT NULL, row_seq)
    ) OVER (PARTITION BY order_id)
), broken AS (
    SELECT row_seq, unnest(string_split(reasons, ',')) AS rule_name FROM remaining
)
SELECT rule_name, count(row_seq) AS violations, min(row_seq) AS first_seq,
       (SELECT count(*) FROM remaining) AS remaining_rows,
       NOT EXISTS (FROM broken) AS loaded
FROM unnest(['order_id', 'customer_name', 'product_name', 'category', 'unit_price', 'quantity'])
    AS rules(rule_name)
LEFT JOIN broken USING (rule_name)
GROUP BY rule_name
