"""Column expressions: parsing, rounding, text and message coding."""
