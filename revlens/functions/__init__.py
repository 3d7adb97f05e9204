"""Column expressions: cleaning rules, parsers and row fingerprints."""
