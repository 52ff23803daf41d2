"""Column expressions for parsing, clinical coding, name normalization and monetary amounts."""
