"""Jobs that query the current state and history of versioned tables."""
