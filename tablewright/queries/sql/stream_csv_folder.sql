SELECT file_name, count(*) FILTER (is_record) AS record_count,
       count(*) FILTER (NOT is_record) AS malformed_lines,
       (SELECT count(*) FROM {quarantine_unloadable_rows@load_export_csv} q
        WHERE q.file_name = lines.file_name) AS unloadable_records
FROM {csv_lines} lines
GROUP BY file_name
