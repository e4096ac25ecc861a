"""Structured Streaming jobs: file-arrival ingest and live counts."""
