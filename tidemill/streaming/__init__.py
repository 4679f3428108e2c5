"""Structured Streaming queries that update lake tables with exactly-once semantics."""
