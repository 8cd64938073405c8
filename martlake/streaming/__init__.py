"""Structured Streaming jobs: file ingestion and continuously maintained summaries."""
