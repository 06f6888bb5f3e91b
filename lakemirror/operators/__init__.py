"""Generic DataFrame transformations for changes, row versions and logs, independent of the shop domain."""
