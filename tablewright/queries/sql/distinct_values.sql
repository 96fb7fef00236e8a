SELECT status FROM stored_orders GROUP BY status
