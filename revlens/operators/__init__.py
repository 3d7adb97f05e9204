"""Reusable DataFrame operators: skew-safe joins, ranking, sketches, graph iterations."""
