SELECT field_name,
       regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS row_count, arg_min(cell, row_seq) AS example
FROM {export_cells}
WHERE cell IS NOT NULL AND field_name IN ('order_id', 'phone', 'unit_price', 'quantity', 'order_date')
GROUP BY ALL
