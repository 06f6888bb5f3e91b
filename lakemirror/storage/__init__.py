"""Storage layer: scratch folders on shared storage and Parquet tables with atomic commits."""
