"""Structured Streaming jobs: the outbox relay, lineage ingest and the live payment lifecycle."""
