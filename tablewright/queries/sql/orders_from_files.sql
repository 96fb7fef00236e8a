-- The finished orders of CSV records, each with the position and file of its record.
SELECT o.*, row_seq, file_name
FROM {normalize_orders} o
JOIN {rebuild_staging} s ON s.order_id = o.order_id
JOIN {raw_orders} USING (row_seq)
