SELECT status, count(*) AS row_count, min(order_id) AS first_order_id,
       coalesce(word, 'Pending') AS folded_status
FROM stored_orders LEFT JOIN {allowed_statuses} ON lower(word) = lower(trim(status, ' '))
WHERE status NOT IN (FROM {allowed_statuses})
GROUP BY ALL
