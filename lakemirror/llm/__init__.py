"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Operators read only their documented columns, so extra
columns can have any name. An empty input produces an empty result with the usual output schema.
"""
