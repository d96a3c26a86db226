"""Column expressions and schema inspection helpers."""
