"""Structured Streaming jobs: sliding statistics, word counts, ingestion and feed export."""
