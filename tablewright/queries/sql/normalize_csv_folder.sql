SELECT * REPLACE (
    nullif(full_name, '') AS full_name, nullif(city, '') AS city, nullif(state, '') AS state,
    nullif(identity_key, '') AS identity_key, nullif(product_name, '') AS product_name,
    nullif(category, '') AS category, nullif(product_key, '') AS product_key)
FROM {normalize_orders@load_export_csv}
