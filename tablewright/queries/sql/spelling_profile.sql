SELECT 'email' AS field_name, count(DISTINCT email) AS spellings_before,
       (SELECT count(DISTINCT email) FROM {build_customers}) AS spellings_after
FROM raw_orders
UNION ALL
SELECT 'phone', count(DISTINCT phone), (SELECT count(DISTINCT phone) FROM {build_customers})
FROM raw_orders
UNION ALL
SELECT 'product', count(DISTINCT [product_name, category]), (SELECT count(*) FROM {build_products})
FROM raw_orders
UNION ALL
SELECT 'status', count(DISTINCT status), (SELECT count(DISTINCT status) FROM {build_orders})
FROM raw_orders
