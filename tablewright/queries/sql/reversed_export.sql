SELECT * REPLACE (~row_seq AS row_seq) FROM {raw_orders}
