"""Column expressions for event time, log parsing, hashing and report formatting."""
