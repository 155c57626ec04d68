"""Column expressions: typing, text cleanup, CSV splitting, bins and predicates."""
