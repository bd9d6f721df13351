"""Domain-agnostic DataFrame operators that return exact results on heavily skewed data.

Column names that start with an underscore are reserved for internal use by these operators.
"""
