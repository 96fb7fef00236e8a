SELECT DISTINCT ON (p.product_id)
       p.product_id, p.unit_price AS old_price, coalesce(new_price, p.unit_price) AS unit_price,
       change_id, effective_date
FROM stored_products p
LEFT JOIN price_changes c
    ON c.product_id = p.product_id AND new_price > 0 AND effective_date <= DATE '2025-12-31'
ORDER BY p.product_id, effective_date DESC, change_id DESC
