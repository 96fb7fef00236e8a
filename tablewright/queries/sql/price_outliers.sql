SELECT order_id, product_key, clean_unit_price, median_price,
       CASE WHEN clean_unit_price > 3 * median_price::DECIMAL(38, 2) THEN 'high'
            WHEN 3 * clean_unit_price::DECIMAL(38, 2) < median_price THEN 'low' END AS direction
FROM {rebuild_staging}
JOIN (
    SELECT product_key, list_sort(list(clean_unit_price))[(count(*) + 1) // 2] AS median_price
    FROM {rebuild_staging} GROUP BY product_key HAVING count(*) >= 5
) USING (product_key)
WHERE median_price > 0 AND direction IS NOT NULL
