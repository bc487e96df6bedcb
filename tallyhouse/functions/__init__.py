"""Column expressions for parsing, timezone-naive timestamps, money, contact keys and sketches."""
