"""Parquet tables with partition-level updates, for upserts and streaming sinks.

Tables use the standard partition layout that any Parquet reader can open, and are updated with Spark's dynamic
partition overwrite. Each supports a single writer. Reads concurrent with a write may need to be retried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.times import DAY, time_block_index
from wardline.operators.frames import union_by_name
from wardline.sources.files import SharedPath
from wardline.sources.replacement import ReplaceableFolder

NULL_TIME_PARTITION = -1


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by `days`-day intervals of a time column. New data touches few partitions at any table size."""

    time: str
    days: int = 1

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"days{self.days}"

    def number(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.coalesce(
            time_block_index(self.time, self.days * DAY), F.lit(NULL_TIME_PARTITION)
        )

    def around(
        self, partitions: Iterable[int], lookback: timedelta, lookahead: timedelta
    ) -> set[int]:
        """Expand the given partitions by `lookback` and `lookahead`, ignoring the null-time partition."""
        width = self.days * DAY
        offsets = range(-lookback // width, -(-lookahead // width) + 1)
        return {
            partition + offset
            for partition in partitions
            if partition != NULL_TIME_PARTITION
            for offset in offsets
        }


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning by the hash of a key, for tables without a time column."""

    key: str
    buckets: int = 256

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return f"hash{self.buckets}"

    def number(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets))


def partitions_of(
    df: DataFrame, partitioning: TimePartitioning | HashPartitioning
) -> set[int]:
    """Collect the distinct partition values of `df`. The result is bounded by the date range or bucket count."""
    return {row[0] for row in df.select(partitioning.number()).distinct().collect()}


class PartitionedTable:
    """A partitioned Parquet table that prunes partitions before listing their files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: TimePartitioning | HashPartitioning,
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partitioning = partitioning

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*self.folders(partitions))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table in place."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(str(self.path))

    def partitions(self) -> set[int]:
        """Return the values of the existing partitions."""
        partition_specs = [
            entry.split("=") for entry in self.path.children() if "=" in entry
        ]
        if any(name != self.partitioning.name for name, _ in partition_specs):
            raise ValueError(f"{self.path} is not partitioned by {self.partitioning}.")
        return {int(value) for _, value in partition_specs}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of `df` under this table's partitioning."""
        return partitions_of(df, self.partitioning)

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the directories of the given partitions (default: all), skipping any that do not exist."""
        selected = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        return [
            f"{self.path}/{self.partitioning.name}={partition}"
            for partition in sorted(selected)
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer, rebalanced so that each task writes only a few evenly sized files."""
        partition_col = self.partitioning.name
        output_df = df.select(
            *self.schema.names, self.partitioning.number().alias(partition_col)
        )
        return output_df.hint("rebalance", partition_col).write.partitionBy(
            partition_col
        )


class CopyOnWriteTable(PartitionedTable):
    """A table that applies inserts, updates and deletes by rewriting the affected partitions.

    A change writes the new partition data and a manifest to a staging directory before overwriting the table.
    If it is interrupted before staging completes, the table is unchanged. If it is interrupted afterwards, the
    next change rolls it forward. A change with the same `change_id` as the previous one is skipped as a replay,
    so even a non-idempotent merge, such as summing counts, is applied exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: TimePartitioning | HashPartitioning,
    ):
        super().__init__(spark, path, schema, partitioning)
        self._prepared = PartitionedTable(spark, f"{path}.change", schema, partitioning)

    def replace(self, df: DataFrame) -> None:
        """Create or fully replace the table. Existing data is preserved if the write fails."""
        self.recover()
        ReplaceableFolder(self.path).replace([self._writer(df)])

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        moving_keys: Sequence[str] = (),
        change_id: int | None = None,
    ) -> None:
        """Upsert `changes_df`. `combine` receives the union of existing and new rows and returns those to keep.

        If a row's key does not determine its partition, pass the key columns as `moving_keys`. The partitions
        containing those keys are then located with a column-pruned scan.
        """
        if self._is_replay(change_id):
            return
        changes_df = changes_df.persist()
        try:
            matched_dfs = (
                [self.read().join(changes_df, list(moving_keys), "left_semi")]
                if moving_keys
                else []
            )
            partitions = self.partitions_of(union_by_name([changes_df, *matched_dfs]))
            self._rewrite(
                partitions,
                combine(union_by_name([self.read(partitions), changes_df])),
                change_id,
            )
        finally:
            changes_df.unpersist()

    def revise(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        change_id: int | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform`, whose output must stay within those partitions."""
        if not self._is_replay(change_id):
            self._rewrite(partitions, transform(self.read(partitions)), change_id)

    def recover(self) -> None:
        """Roll forward an interrupted change, if there is one."""
        ReplaceableFolder(self.path).finish()
        if self._mark("_READY").exists() and not self._mark("_APPLIED").exists():
            self._apply_prepared()

    def last_change(self) -> int | None:
        """Return the last applied `change_id`, or None if there is none or a later change is partially staged."""
        self.recover()
        return self._note()["id"] if self._mark("_APPLIED").exists() else None

    def _mark(self, name: str) -> SharedPath:
        return self._prepared.path / name

    def _note(self) -> dict:
        return json.loads(self._mark("_NOTE").read_text())

    def _is_replay(self, change_id: int | None) -> bool:
        return self.last_change() == change_id and change_id is not None

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partitioning.name).parquet(str(self.path))

    def _rewrite(
        self, partitions: Collection[int], df: DataFrame, change_id: int | None
    ) -> None:
        if not partitions:
            return
        self._prepared.overwrite(df)
        if unexpected := self._prepared.partitions().difference(partitions):
            raise ValueError(
                f"The change would overwrite partitions that it has not read: {sorted(unexpected)}."
            )
        self._mark("_NOTE").write_text(
            json.dumps({"id": change_id, "partitions": sorted(partitions)})
        )
        self._mark("_READY").write_text("")
        self._apply_prepared()

    def _apply_prepared(self) -> None:
        staged_partitions = self._prepared.partitions()
        if staged_partitions:
            self._overwrite_partitions(
                self.spark.read.schema(self.schema).parquet(str(self._prepared.path))
            )
        for path_to_truncate in self.folders(
            set(self._note()["partitions"]) - staged_partitions
        ):
            self.read([]).write.mode("overwrite").parquet(path_to_truncate)
        self._mark("_APPLIED").write_text("")
