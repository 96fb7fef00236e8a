SELECT row_seq, file_name, order_id FROM {load_export_csv}
