SELECT DISTINCT ON (product_key)
       product_key, raw_product_name, clean_category, clean_unit_price, count(*) AS variant_rows
FROM {rebuild_staging}
GROUP BY ALL
ORDER BY product_key, variant_rows DESC, raw_product_name, clean_category, clean_unit_price
