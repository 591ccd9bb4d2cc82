"""Structured Streaming jobs: ingest, dead-letter, running aggregates, dedupe, trip files."""
