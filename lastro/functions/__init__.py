"""Column expressions for text parsing, rounding, dates and Brazilian number formatting."""
