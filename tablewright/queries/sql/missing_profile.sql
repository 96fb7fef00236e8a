SELECT field_name,
       count(row_seq) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
       count(*) FILTER (upper(trim(cell, ' ')) = 'N/A') AS na_rows,
       (null_rows + blank_rows + na_rows) / nullif(count(row_seq), 0) AS missing_share
FROM unnest(['order_id', 'customer_name', 'email', 'phone', 'city', 'state', 'product_name',
             'category', 'unit_price', 'quantity', 'order_date', 'status']) AS fields(field_name)
LEFT JOIN {export_cells} USING (field_name)
GROUP BY field_name
