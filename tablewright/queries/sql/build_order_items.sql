SELECT row_number() OVER (ORDER BY row_seq) AS order_item_id, order_id, product_id,
       clean_quantity AS quantity, clean_unit_price AS unit_price
FROM {rebuild_staging} JOIN {build_products} USING (product_key)
