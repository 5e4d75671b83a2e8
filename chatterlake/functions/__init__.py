"""Column expressions: text, time, JSON, identifiers and quality scores."""
