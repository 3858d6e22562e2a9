"""Column expressions for dates, strings, list columns, JSON and keyed random values."""
