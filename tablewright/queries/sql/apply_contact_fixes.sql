WITH usable AS (
    SELECT *,
           CASE field_name
               WHEN 'phone' THEN regexp_extract(regexp_replace(new_value, '\D', '', 'g'), '^1?(\d{10})$', 1)
               WHEN 'city' THEN trim(new_value, ' ')
               WHEN 'state' THEN upper(trim(new_value, ' ')) END AS cleaned
    FROM contact_fixes
    WHERE fixed_at IS NOT NULL AND cleaned <> ''
), latest AS (
    SELECT customer_id,
           arg_max(cleaned, (fixed_at, fix_id)) FILTER (field_name = 'phone') AS phone,
           arg_max(cleaned, (fixed_at, fix_id)) FILTER (field_name = 'city') AS city,
           arg_max(cleaned, (fixed_at, fix_id)) FILTER (field_name = 'state') AS state
    FROM usable GROUP BY customer_id
)
SELECT c.* REPLACE (coalesce(f.phone, c.phone) AS phone, coalesce(f.city, c.city) AS city,
                    coalesce(f.state, c.state) AS state),
       (coalesce(f.phone, c.phone) IS DISTINCT FROM c.phone)::INTEGER
       + (coalesce(f.city, c.city) IS DISTINCT FROM c.city)::INTEGER
       + (coalesce(f.state, c.state) IS DISTINCT FROM c.state)::INTEGER AS fields_changed
FROM stored_customers c LEFT JOIN latest f USING (customer_id)
