SELECT order_date AS raw_value, coalesce(clean_order_date, DATE '1900-01-01') AS clean_value,
       count(*) AS row_count
FROM raw_orders JOIN {standardize_orders} USING (row_seq)
GROUP BY ALL
