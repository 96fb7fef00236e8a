WITH RECURSIVE marks(customer_id, mark) AS (
    SELECT customer_id, ['email', email] FROM stored_customers WHERE email <> ''
    UNION ALL
    SELECT customer_id, ['key', identity_key] FROM stored_customers WHERE identity_key <> ''
    UNION ALL
    SELECT customer_id, ['phone', phone, full_name] FROM stored_customers
    WHERE phone <> '' AND full_name <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM marks a JOIN marks b USING (mark)
), reach(customer_id, here) AS (
    SELECT customer_id, customer_id FROM stored_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
), groups AS (
    SELECT customer_id, min(here) AS surviving_id, count(*) AS group_size FROM reach GROUP BY 1
)
SELECT customer_id, surviving_id, group_size,
       count(DISTINCT order_id) FILTER (customer_id <> surviving_id) AS orders_moved
FROM groups LEFT JOIN stored_orders USING (customer_id)
GROUP BY ALL
