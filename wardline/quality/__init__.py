"""Data quality audits of the raw tables and silver transformations, for data too large to inspect manually."""
