SELECT order_id, customer_id, coalesce(clean_order_date, DATE '1900-01-01') AS order_date,
       clean_status AS status
FROM {rebuild_staging} JOIN {build_customers} USING (identity_key)
