"""Column expressions: number parsing, location codes, labels, flags and aggregates."""
