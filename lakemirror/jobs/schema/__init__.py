"""Schema evolution jobs for columns added, dropped or renamed at the source."""
