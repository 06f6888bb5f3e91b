SELECT * EXCLUDE (state) FROM gold_customers WHERE state = 'source'
