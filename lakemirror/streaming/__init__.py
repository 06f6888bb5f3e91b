"""Streaming consumers of the change feed: the mirror and incrementally maintained tables."""
