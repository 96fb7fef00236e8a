SELECT (row_number() OVER (ORDER BY order_id, order_item_id))::INTEGER AS row_no,
       full_name, email, order_date, product_name, quantity, unit_price
FROM {stored_lines}
QUALIFY row_no <= 5
