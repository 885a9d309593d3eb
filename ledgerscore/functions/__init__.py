"""Column expressions: payload parsing, time arithmetic and scoring rules."""
