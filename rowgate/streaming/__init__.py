"""Structured Streaming jobs: routing, upserts, and stateful data quality metrics."""
