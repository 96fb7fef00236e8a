-- Every field of every export row, nulls included.
FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_seq))))
