SELECT order_item_id,
       [customer_name, upper(customer_name), ' ' || customer_name || ' ', lower(customer_name)]
           [s % 4 + 1] AS customer_name,
       if(s BETWEEN 12 AND 23, ' ', '')
           || [email, upper(email), upper(email[:1]) || lower(email[2:])][s % 3 + 1]
           || if(s >= 24, ' ', '') AS email,
       [city, lower(city), city || ' '][s % 3 + 1] AS city,
       if(s % 3 = 1, lower(state), state) AS state,
       [product_name, lower(product_name), regexp_replace(product_name, ' ', '  ')][s % 3 + 1]
           AS product_name,
       if(s % 3 = 1, lower(category), category) AS category,
       [status, lower(status), upper(status)][s % 3 + 1] AS status
FROM (SELECT *, (order_item_id % 36 + 36) % 36 AS s FROM {flatten_export})
