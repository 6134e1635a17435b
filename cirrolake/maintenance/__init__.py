"""Compaction and version expiry: execution on stored tables and planning across many tables."""
