WITH facts AS (
    SELECT DISTINCT file_name, 'listed' AS stage FROM export_lines
    UNION ALL SELECT file_name, if(is_record, 'raw', 'malformed') FROM {csv_lines}
    UNION ALL SELECT file_name, 'quarantined' FROM {quarantine_unloadable_rows@load_export_csv}
    UNION ALL SELECT file_name, 'sale'
              FROM {dedup_business_key@load_export_csv} JOIN {load_export_csv} USING (row_seq)
    UNION ALL BY NAME FROM {orders_from_all_files}
)
SELECT grouping(file_name) = 1 AS is_total, coalesce(file_name, '') AS file_name,
       count(*) FILTER (stage = 'malformed') AS malformed_lines,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'quarantined') AS quarantined_rows,
       count(*) FILTER (stage = 'sale') AS after_business_key,
       count(order_id) AS after_order_id,
       raw_rows - quarantined_rows - after_order_id AS duplicates_removed,
       count(DISTINCT customer_id) AS customer_rows, count(DISTINCT product_id) AS product_rows,
       count(order_id) AS order_rows, count(order_item_id) AS item_rows,
       count(DISTINCT email) AS distinct_emails,
       coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses,
       count(*) FILTER (order_date = DATE '1900-01-01') AS sentinel_dates
FROM facts
GROUP BY ROLLUP (facts.file_name)
