"""Data quality checks for source files, raw tables and training tables."""
