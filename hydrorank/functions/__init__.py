"""Column expressions and distributed statistics helpers."""
