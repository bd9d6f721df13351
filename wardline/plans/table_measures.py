"""Table-level metrics reported by the jobs that write tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import quote_identifier
from wardline.sources.store import TableStore


def row_count() -> Column:
    """Return an aggregate that counts rows."""
    return F.count("*").alias("row_count")


def column_count(table: DataFrame) -> Column:
    """Return the number of columns as a literal."""
    return F.lit(len(table.columns)).alias("column_count")


def filled_cells(table: DataFrame) -> Column:
    """Return an aggregate that counts non-null values across all columns."""
    return F.expr(
        " + ".join(f"count({quote_identifier(name)})" for name in table.columns)
    ).alias("filled_cells")


def total_chars(table: DataFrame) -> Column:
    """Return an aggregate that counts Unicode code points across all columns."""
    length_exprs = (
        f"coalesce(sum(length(string({quote_identifier(name)}))), 0)"
        for name in table.columns
    )
    return F.expr(" + ".join(length_exprs)).alias("total_chars")


class MetricsCollectingStore(TableStore):
    """A store that collects row counts and other additive metrics during each write to avoid a second scan."""

    def __init__(
        self, spark: SparkSession, root: str, *metric_fns: Callable[[DataFrame], Column]
    ):
        super().__init__(spark, root)
        self._sums, self._written = metric_fns, {}

    def replace_in_parts(self, table: str, parts: Iterable[DataFrame]) -> DataFrame:
        observations = []

        def attach_observation(df: DataFrame) -> DataFrame:
            observations.append(Observation())
            return df.observe(observations[-1], *self._aggregates(df))

        stored_df = super().replace_in_parts(table, map(attach_observation, parts))
        self._written[table] = Counter()
        for observation in observations:
            self._written[table].update(observation.get)
        return stored_df

    def measures(self, table: str) -> dict[str, int]:
        """Return a table's `row_count` and other metrics, scanning it only if this instance did not write it."""
        if table in self._written:
            return dict(self._written[table])
        df = self.read(table)
        return df.agg(*self._aggregates(df)).first().asDict()

    def _aggregates(self, df: DataFrame) -> list[Column]:
        return [row_count(), *(metric_fn(df) for metric_fn in self._sums)]
