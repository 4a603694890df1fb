"""Structured Streaming ingest of the rating delivery feed."""
