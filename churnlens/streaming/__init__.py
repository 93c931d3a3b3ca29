"""Structured Streaming jobs: incremental landing ingest and billing sync."""
