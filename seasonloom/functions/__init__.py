"""Column expressions: parsing, calendars, error metrics and tail probabilities."""
