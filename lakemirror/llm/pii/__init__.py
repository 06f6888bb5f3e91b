"""Detect personally identifiable information (PII) and secrets in documents."""
