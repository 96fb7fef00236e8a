SELECT * EXCLUDE (row_seq) FROM {load_export_csv}
