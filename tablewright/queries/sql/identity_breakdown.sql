SELECT basis, count(DISTINCT customer_id) AS customer_count, count(order_id) AS order_count
FROM unnest(['email', 'phone', 'name']) AS bases(basis)
LEFT JOIN {normalize_orders}
    ON basis = CASE WHEN email IS NOT NULL THEN 'email' WHEN phone IS NOT NULL THEN 'phone'
                    ELSE 'name' END
GROUP BY basis
