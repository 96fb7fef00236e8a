-- The cleaned rows, each with the names of the rules that it breaks.
SELECT *,
       nullif(concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN raw_name IS NULL THEN 'customer_name' END,
           CASE WHEN product_key IS NULL THEN 'product_name' END,
           CASE WHEN clean_category IS NULL THEN 'category' END,
           CASE WHEN clean_unit_price IS NULL THEN 'unit_price' END,
           CASE WHEN clean_quantity IS NULL OR clean_quantity < 1 THEN 'quantity' END
       ), '') AS reasons
FROM {standardize_orders}
