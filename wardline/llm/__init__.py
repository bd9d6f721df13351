"""Operators that turn a table of documents into training data for language models.

They read the columns `doc_id` (an integer) and `text`. Unless documented otherwise, null text is treated as empty,
duplicate rows produce identical results, empty input produces empty output, and an output column replaces an
input column of the same name. Nothing else in Wardline depends on this package.
"""
