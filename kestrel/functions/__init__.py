"""Column expressions: text, numbers, dates, JSON and record bytes."""
