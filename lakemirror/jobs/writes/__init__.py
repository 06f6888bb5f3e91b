"""Set-based inserts, updates and deletes."""
