"""Structured Streaming jobs: continuous ingest, running aggregates and merges."""
