-- Every stored row with the first reason to set it aside, or null if it stays.
WITH c AS (
    SELECT customer_id,
           CASE WHEN full_name IS NULL OR identity_key IS NULL THEN 'not_null'
                WHEN customer_id > min(customer_id) OVER (PARTITION BY identity_key)
                  OR (email IS NOT NULL AND customer_id > min(customer_id) OVER (PARTITION BY email))
                THEN 'unique' END AS reason
    FROM stored_customers
), p AS (
    SELECT product_id,
           CASE WHEN product_name || category || unit_price || product_key IS NULL THEN 'not_null'
                WHEN product_id > min(product_id) OVER (PARTITION BY product_key) THEN 'unique'
           END AS reason
    FROM stored_products
), o AS (
    SELECT order_id,
           CASE WHEN s.customer_id IS NULL OR order_date IS NULL OR status IS NULL THEN 'not_null'
                WHEN status NOT IN (FROM {allowed_statuses}) THEN 'domain'
                WHEN c.customer_id IS NULL THEN 'foreign_key'
                WHEN c.reason IS NOT NULL THEN 'parent_removed' END AS reason
    FROM {distinct_orders} s LEFT JOIN c ON c.customer_id = s.customer_id
), i AS (
    SELECT order_item_id,
           CASE WHEN s.order_id IS NULL OR s.product_id IS NULL OR quantity IS NULL
                  OR unit_price IS NULL THEN 'not_null'
                WHEN quantity < 1 THEN 'positive'
                WHEN o.order_id IS NULL OR p.product_id IS NULL THEN 'foreign_key'
                WHEN coalesce(o.reason, p.reason) IS NOT NULL THEN 'parent_removed' END AS reason
    FROM stored_order_items s
    LEFT JOIN o ON o.order_id = s.order_id
    LEFT JOIN p ON p.product_id = s.product_id
)
SELECT 'stored_customers' AS table_name, customer_id AS row_id, reason FROM c
UNION ALL SELECT 'stored_products', * FROM p
UNION ALL SELECT 'stored_orders', * FROM o
UNION ALL SELECT 'stored_order_items', * FROM i
