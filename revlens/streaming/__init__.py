"""Structured Streaming versions of the review ingestion and counts."""
