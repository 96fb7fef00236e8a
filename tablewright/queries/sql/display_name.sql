SELECT customer_name AS raw_value, upper(raw_name[:1]) || lower(raw_name[2:]) AS clean_value,
       count(*) AS row_count
FROM raw_orders JOIN {standardize_orders} USING (row_seq)
GROUP BY ALL
