"""Jobs that reconcile the mirror and the gold layer against the source."""
