SELECT customer_id, email, first_name, last_name, country, created_at, updated_at, version FROM live_customers
