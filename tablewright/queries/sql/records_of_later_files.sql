SELECT * FROM {load_export_csv}
WHERE file_name <> (SELECT file_name FROM {load_export_csv} WHERE row_seq = 1)
