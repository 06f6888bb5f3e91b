"""Jobs that incrementally maintain results from the change feed."""
