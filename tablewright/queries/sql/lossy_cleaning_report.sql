SELECT row_seq, field_name, cell AS raw_value
FROM {export_cells} JOIN {standardize_orders} USING (row_seq)
WHERE CASE field_name
    WHEN 'phone' THEN regexp_matches(cell, '[0-9]') AND clean_phone IS NULL
    WHEN 'order_date' THEN trim(cell, ' ') <> '' AND clean_order_date IS NULL
    WHEN 'status' THEN clean_status = 'Pending' AND lower(trim(cell, ' ')) IS DISTINCT FROM 'pending'
    WHEN 'unit_price' THEN cell IS NOT NULL AND (clean_unit_price IS NULL
        OR NOT regexp_full_match(trim(cell, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
    WHEN 'quantity' THEN cell IS NOT NULL AND (clean_quantity IS NULL
        OR NOT regexp_full_match(trim(cell, ' '), '[+-]?\d+'))
END
