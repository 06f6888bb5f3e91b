SELECT * EXCLUDE (state) FROM gold_revenue WHERE state = 'source'
