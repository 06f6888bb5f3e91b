"""Jobs that monitor lag, backlog, errors, freshness and capacity."""
