SELECT unnest(['product_name', 'product_key', 'email', 'identity_key']) AS join_key,
       count(*) AS staged_rows,
       unnest([
           count(*) FILTER (NOT EXISTS (FROM {build_products} p WHERE p.product_name = s.raw_product_name)),
           count(*) FILTER (NOT EXISTS (FROM {build_products} p WHERE p.product_key = s.product_key)),
           count(*) FILTER (NOT EXISTS (FROM {build_customers} c WHERE c.email = s.clean_email)),
           count(*) FILTER (NOT EXISTS (FROM {build_customers} c WHERE c.identity_key = s.identity_key))
       ]) AS lost_rows
FROM {rebuild_staging} s
