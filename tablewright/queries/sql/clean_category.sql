SELECT category AS raw_value, clean_category AS clean_value,
       count(*) AS row_count
FROM raw_orders JOIN {standardize_orders} USING (row_seq)
GROUP BY ALL
