SELECT * FROM {orders_from_files@load_export_csv}
