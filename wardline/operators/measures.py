"""Mergeable aggregates, which allow a skewed group to be split into blocks and the partial results combined."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A single-column aggregate that ignores nulls. Create it with `sum_measure`, `min_measure` or `max_measure`.

    Attributes:
        function: SQL aggregate function, applied to both input rows and partial results.
        pairwise: SQL template that merges two partial results, `{0}` and `{1}`, in the same row.
        span: Lookback duration when the measure is used in a rolling window.
    """

    column: str
    function: str
    pairwise: str
    span: timedelta | None = None

    def aggregate(self, expr: str) -> Column:
        """Apply the aggregate function to a column or SQL expression."""
        return F.expr(f"{self.function}({expr})")

    def combine(self, partial_cols: Sequence[str]) -> Column:
        """Merge partial results stored in separate columns of the same row."""
        return F.expr(reduce(self.pairwise.format, partial_cols))


def sum_measure(column: str, span: timedelta | None = None) -> Measure:
    """Create a measure for the sum of a column."""
    return Measure(column, "sum", "coalesce({0} + {1}, {0}, {1})", span)


def min_measure(column: str, span: timedelta | None = None) -> Measure:
    """Create a measure for the minimum of a column."""
    return Measure(column, "min", "least({0}, {1})", span)


def max_measure(column: str, span: timedelta | None = None) -> Measure:
    """Create a measure for the maximum of a column."""
    return Measure(column, "max", "greatest({0}, {1})", span)
