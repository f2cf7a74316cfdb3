"""Column expressions: money measures, derived attributes, calendar, hashes."""
