SELECT count(DISTINCT email) AS distinct_emails FROM stored_customers
