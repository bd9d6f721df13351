"""Column expressions for timestamps, nested cells, code sets and CSV fields, using only Spark built-ins."""
