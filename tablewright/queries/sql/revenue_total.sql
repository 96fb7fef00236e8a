SELECT coalesce(sum(amount), 0) AS revenue, count(*) AS line_items,
       coalesce(sum(amount) FILTER (p.product_id IS NULL), 0) AS unmatched_revenue,
       count(*) FILTER (p.product_id IS NULL) AS unmatched_items
FROM {valued_items} i LEFT JOIN stored_products p ON p.product_id = i.product_id
