SELECT row_number() OVER (ORDER BY product_key) AS product_id,
       raw_product_name AS product_name, clean_category AS category, clean_unit_price AS unit_price,
       product_key
FROM {most_frequent_variant}
