"""Wardline: Apache Spark pipelines that build acute kidney injury labels, features and studies from ICU records."""

__version__ = "0.1.0"
