SELECT table_name, column_name, cell AS key_value, count(*) AS row_count,
       min(row_id) AS lowest_id, max(row_id) AS highest_id
FROM {stored_cells} JOIN {unique_columns} USING (table_name, column_name)
WHERE cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
