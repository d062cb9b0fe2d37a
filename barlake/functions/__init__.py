"""Column expressions: JSON answers, calendar arithmetic and ticker text."""
