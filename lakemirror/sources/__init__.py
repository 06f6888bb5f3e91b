"""Readers and writers for snapshots, the change feed (batch or streaming), operational logs, and text exports."""
