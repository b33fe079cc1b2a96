"""Column expressions and supporting helpers for molecular structures."""
