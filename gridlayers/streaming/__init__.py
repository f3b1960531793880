"""Structured Streaming jobs: topic ingest with quarantine, stream dedup and
rolling daily aggregates."""
