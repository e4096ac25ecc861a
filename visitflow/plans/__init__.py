"""Stateful jobs: the table store, ingest runs, conflict resolution and alerts."""
