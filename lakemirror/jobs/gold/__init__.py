"""Gold-layer business tables and reports."""
