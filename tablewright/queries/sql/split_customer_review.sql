SELECT c.customer_id, c.full_name, c.phone, count(*) AS candidate_count,
       min(twin.customer_id) AS suggested_id, arg_min(twin.email, twin.customer_id) AS suggested_email,
       (SELECT count(*) FROM {build_orders} o WHERE o.customer_id = c.customer_id) AS order_count
FROM {build_customers} c
JOIN {build_customers} twin ON twin.full_name = c.full_name AND twin.phone = c.phone
WHERE c.email IS NULL AND twin.email IS NOT NULL
GROUP BY c.customer_id, c.full_name, c.phone
