SELECT *, quantity * unit_price::DECIMAL(38, 2) AS amount FROM stored_order_items
