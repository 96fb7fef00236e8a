SELECT * EXCLUDE (sale_seq, amount) FROM {loadable_rows} WHERE row_seq = sale_seq
