"""Column -> Column expressions: text folding, addresses, tax IDs, dates and numbers."""
