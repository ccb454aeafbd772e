"""Whole jobs: ingest pipelines and ready-to-run reports over stored tables."""
