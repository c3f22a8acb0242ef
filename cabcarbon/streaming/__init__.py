"""Structured Streaming ingest of monthly trip files as they arrive."""
