SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id)), '') FROM stored_customers
