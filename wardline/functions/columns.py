"""Small helpers for SQL quoting and building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. The result evaluates to false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_non_empty(column: Column | str) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return F.coalesce(column, F.lit("")) != ""


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so that each is evaluated once per row.

    Spark pushes a downstream filter or join key below a plain projection by inlining its expression, which would
    run each regular expression two or three times. Generator output is not inlined. This also prevents
    pruning of unused fields, so pass only the columns you need.
    """
    return F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
