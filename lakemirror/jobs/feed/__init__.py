"""Jobs that ingest, stage and audit the change feed."""
