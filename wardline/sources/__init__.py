"""I/O for CSV extracts, Parquet tables and shared scratch space."""
