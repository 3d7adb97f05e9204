"""Pipelines: cleaning, reports, extracts, audits, statistics, jobs."""
