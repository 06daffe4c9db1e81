"""Column expressions: delimited text, numbers and times, JSON values."""
