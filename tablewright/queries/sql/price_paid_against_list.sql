SELECT DISTINCT ON (order_item_id)
       order_item_id, i.product_id, order_date, unit_price, new_price AS list_price,
       unit_price::DECIMAL(38, 2) - new_price AS difference
FROM stored_order_items i
LEFT JOIN {distinct_orders} USING (order_id)
LEFT JOIN price_changes c
    ON c.product_id = i.product_id AND new_price > 0
   AND effective_date <= nullif(order_date, DATE '1900-01-01')
ORDER BY order_item_id, effective_date DESC, change_id DESC
