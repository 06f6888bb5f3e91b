SELECT n.* EXCLUDE (state), o.revenue_cents AS previous_revenue_cents
FROM gold_revenue n LEFT JOIN gold_revenue o ON o.state = 'april_11' AND o.day = n.day AND o.category = n.category
WHERE n.state = 'source'
