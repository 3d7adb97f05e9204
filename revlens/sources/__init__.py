"""Schemas, readers and writers for raw and curated tables."""
