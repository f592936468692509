"""Structured Streaming jobs: incremental CSV ingest and incremental upserts."""
