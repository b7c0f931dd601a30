"""Structured Streaming jobs: bronze ingest, replay-free ingest, monitoring, live features and alerts."""
