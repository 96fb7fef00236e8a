SELECT q.row_seq, q.reasons AS repaired_fields,
       q.* EXCLUDE (row_seq, reasons) REPLACE (
           coalesce(q.customer_name, c.full_name) AS customer_name,
           coalesce(q.category, p.category) AS category,
           if(s.clean_unit_price IS NULL, p.unit_price::VARCHAR, q.unit_price) AS unit_price)
FROM {quarantine_unloadable_rows} q
JOIN {standardize_orders} s ON s.row_seq = q.row_seq
LEFT JOIN {build_customers} c ON c.identity_key = coalesce(s.clean_email, s.clean_phone)
LEFT JOIN {build_products} p ON p.product_key = s.product_key
WHERE s.order_id IS NOT NULL AND s.product_key IS NOT NULL AND s.clean_quantity >= 1
  AND coalesce(s.raw_name, c.full_name) IS NOT NULL
  AND coalesce(s.clean_category, p.category) IS NOT NULL
  AND coalesce(s.clean_unit_price, p.unit_price) IS NOT NULL
