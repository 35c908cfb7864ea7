"""Column expressions for parsing, naming and statistics that return null instead of failing."""
