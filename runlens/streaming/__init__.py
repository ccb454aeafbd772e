"""Structured Streaming versions of the ingest and of the hourly throughput report."""
