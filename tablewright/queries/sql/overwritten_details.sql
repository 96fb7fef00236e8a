WITH fields AS (
    SELECT unnest(['full_name', 'phone', 'city', 'state', 'product_name', 'category']) AS field_name,
           unnest(range(6)) AS field_no
), cells AS (
    SELECT unnest(range(6)) AS field_no,
           unnest([raw_name, clean_phone, clean_city, clean_state, raw_product_name, clean_category])
               AS own,
           unnest([full_name, phone, city, state, product_name, category]) AS shown
    FROM {rebuild_staging} JOIN {normalize_orders} USING (order_id)
)
SELECT field_name,
       count(cells.field_no) AS order_count,
       count(*) FILTER (coalesce(own, '') <> coalesce(shown, '')) AS changed_orders,
       count(*) FILTER (own <> shown AND lower(own) = lower(shown)) AS recased_orders,
       count(*) FILTER (own <> '' AND coalesce(shown, '') = '') AS erased_orders,
       count(*) FILTER (coalesce(own, '') = '' AND shown <> '') AS gained_orders
FROM fields LEFT JOIN cells ON cells.field_no = fields.field_no
GROUP BY field_name
