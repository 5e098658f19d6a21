"""Column expressions: change records, clock repair, timestamps."""
