SELECT count(*) FILTER (order_date = DATE '1900-01-01') AS sentinel_dates FROM stored_orders
