"""End-to-end jobs. Each takes a SparkSession and the folder holding the
stored tables and returns a lazy DataFrame (or runs a write and returns
what it wrote)."""
