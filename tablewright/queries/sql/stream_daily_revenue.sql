SELECT coalesce(clean_order_date, DATE '1900-01-01') AS order_date, clean_category AS category,
       sum(clean_quantity * clean_unit_price::DECIMAL(38, 2)) AS revenue, count(*) AS line_items
FROM {rebuild_staging@order_feed}
GROUP BY ALL
