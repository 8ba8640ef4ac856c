"""Incremental jobs: Structured Streaming ingest with upserts into stored tables."""
