SELECT * EXCLUDE (state) FROM gold_orders WHERE state = 'source'
