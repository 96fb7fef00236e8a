WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY row_seq) AS order_item_id
    FROM {dedup_business_key}
    WHERE row_seq IN (SELECT row_seq FROM {dedup_keep_order_lines})
), usual AS (
    SELECT product_key, raw_product_name, clean_category, clean_unit_price
    FROM lines
    GROUP BY product_key, raw_product_name, clean_category, clean_unit_price
    QUALIFY row_number() OVER (
        PARTITION BY product_key
        ORDER BY count(*) DESC, raw_product_name, clean_category, clean_unit_price) = 1
), products AS (
    SELECT row_number() OVER (ORDER BY product_key) AS product_id, raw_product_name AS product_name,
           clean_category AS category, clean_unit_price AS list_price, product_key
    FROM usual
)
SELECT order_id, order_date, status, customers.*, products.*,
       order_item_id, clean_quantity AS quantity, clean_unit_price AS unit_price
FROM lines
JOIN products USING (product_key)
JOIN {build_orders} USING (order_id)
JOIN {build_customers} customers USING (customer_id)
