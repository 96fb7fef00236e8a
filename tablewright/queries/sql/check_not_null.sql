SELECT table_name, row_id, column_name, count(*) AS row_count
FROM {stored_cells} JOIN {required_columns} USING (table_name, column_name)
WHERE cell IS NULL
GROUP BY ALL
