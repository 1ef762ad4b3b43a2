"""Column functions: built-in Spark expressions, no Python per row."""
