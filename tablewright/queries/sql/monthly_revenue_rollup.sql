SELECT coalesce(period, 'all') AS order_month, coalesce(folded, 'all') AS status,
       count(DISTINCT order_id) AS order_count, count(order_item_id) AS line_items,
       coalesce(sum(amount), 0) AS revenue
FROM (
    SELECT order_id, coalesce(word, 'Pending') AS folded,
           coalesce(strftime(nullif(order_date, DATE '1900-01-01'), '%Y-%m'), 'unknown') AS period
    FROM {distinct_orders} LEFT JOIN {allowed_statuses} ON lower(word) = lower(trim(status, ' '))
)
LEFT JOIN {valued_items} USING (order_id)
GROUP BY ROLLUP (period, folded)
