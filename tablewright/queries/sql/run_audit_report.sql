SELECT *,
       (SELECT count(*) FROM {build_customers}) AS customer_rows,
       (SELECT count(*) FROM {build_products}) AS product_rows,
       (SELECT count(*) FROM {build_orders}) AS order_rows,
       (SELECT count(*) FROM {build_order_items}) AS item_rows,
       (SELECT count(DISTINCT email) FROM {build_customers}) AS distinct_emails,
       (SELECT coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') FROM {build_orders})
           AS statuses,
       (SELECT count(*) FROM {build_orders} WHERE order_date = DATE '1900-01-01') AS sentinel_dates
FROM {dedup_funnel}
