"""Log-structured tables whose amortized write cost scales with batch size rather than table size.

Each table supports a single writer, and reads concurrent with a write may need to be retried. The directories
also contain stale or uncompacted rows, so always read them through these classes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.frames import union_by_name
from wardline.sources.files import SharedPath
from wardline.sources.partitioned import (
    HashPartitioning,
    TimePartitioning,
    PartitionedTable,
    CopyOnWriteTable,
)

RUNS_PER_MERGE = 8
# Compact pending batches into the base table once they reach this fraction of its size.
COMPACTION_RATIO = 1 / 8


class _LogState(NamedTuple):
    batch: int = -1
    batches: int = 0


class BatchLog:
    """An append-only log of batches, with each row's batch ID stored in the `batch` column.

    Each batch is written as a separate partitioned table, called a *run*. Compaction is size-tiered: every eighth
    run in a tier is merged with the previous seven into one run of the next tier, and later runs overwrite their
    directories. A million batches therefore occupy fewer than 50 runs, with each row rewritten six times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: TimePartitioning | HashPartitioning,
    ):
        self.path = SharedPath(spark, path)
        self.partitioning = partitioning
        self._schema = f"{schema}, batch bigint"

    def append(self, df: DataFrame, batch_id: int, afresh: bool = False) -> set[int]:
        """Append a batch and return the affected partitions. Retrying a batch overwrites its previous attempt.

        If `afresh` is set, all earlier batches are discarded.
        """
        prior_count = 0 if afresh else self._count_before(batch_id)
        runs_before = _get_run_names(prior_count)
        runs_after = _get_run_names(prior_count + 1)
        (target_name,), merged_runs = runs_after - runs_before, runs_before - runs_after
        run = self._run(target_name)
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
        run.overwrite(
            union_by_name([batch_df, *(self._run(name).read() for name in merged_runs)])
        )
        (run.path / "_NOTE").write_text(
            json.dumps(_LogState(batch_id, prior_count + 1))
        )
        (run.path / "_READY").write_text("")
        return (
            run.partitions_of(run.read().filter(F.col("batch") == batch_id))
            if merged_runs
            else run.partitions()
        )

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all). `before` excludes a previous attempt at the current batch ID."""
        paths = [
            path for run in self._live_runs(before) for path in run.folders(partitions)
        ]
        return (
            self.path.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._latest().batch

    def size(self) -> int:
        """Return the total size of the live runs in bytes."""
        return sum(run.path.size() for run in self._live_runs())

    def _run(self, name: str) -> PartitionedTable:
        return PartitionedTable(
            self.path.spark, str(self.path / name), self._schema, self.partitioning
        )

    def _live_runs(self, before: int | None = None) -> list[PartitionedTable]:
        return [
            self._run(name)
            for name in sorted(_get_run_names(self._count_before(before)))
        ]

    def _count_before(self, batch_id: int | None) -> int:
        state = self._latest()
        return state.batches - (state.batch == batch_id)

    def _latest(self) -> _LogState:
        state_files = (
            self.path / f"{name}/_NOTE" for name in self.path.children(holding="_READY")
        )
        return max(
            (
                _LogState(*json.loads(state_file.read_text()))
                for state_file in state_files
            ),
            default=_LogState(),
        )


def _get_run_names(batch_count: int) -> set[str]:
    """Return the live run names. Each base-`RUNS_PER_MERGE` digit of `batch_count` is one tier's run count."""
    run_names, run_size = set(), 1
    while batch_count:
        batch_count, run_count = divmod(batch_count, RUNS_PER_MERGE)
        run_names |= {f"run-{run_size}-{index}" for index in range(run_count)}
        run_size *= RUNS_PER_MERGE
    return run_names


class MergeOnReadTable:
    """A merge-on-read table of aggregates that `combine` can merge in any order, such as the latest row per key.

    Looking up a batch's keys in a large table would require a full scan. Instead, batches are appended to a log,
    which `read` merges with the base table. The log is compacted only once it reaches a fixed fraction of the
    table's size, which bounds write amplification. See `CopyOnWriteTable.merge` for `moving_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: TimePartitioning | HashPartitioning,
        combine: Callable[[DataFrame], DataFrame],
        moving_keys: Sequence[str] = (),
    ):
        self._table = CopyOnWriteTable(spark, path, schema, partitioning)
        self.columns = self._table.schema.names
        self._waiting = BatchLog(
            spark,
            f"{path}.waiting",
            schema,
            HashPartitioning(self.columns[0], buckets=1),
        )
        self._combine = combine
        self._moving_keys = moving_keys

    def add(self, aggregates_df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch and compact if needed. A replay of the latest batch ID is not appended again."""
        last_id = self._waiting.last_batch()
        if batch_id != last_id:
            self._waiting.append(
                aggregates_df,
                last_id + 1 if batch_id is None else batch_id,
                afresh=self._is_folded(),
            )
        if (
            not self._table.path.exists()
            or self._waiting.size() >= COMPACTION_RATIO * self._table.path.size()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending batches into the base table, making them visible to direct readers of its directory."""
        if not self._is_folded():
            changes_df = self._waiting.read().drop("batch")
            self._table.merge(
                changes_df,
                self._combine,
                self._moving_keys,
                change_id=self._waiting.last_batch(),
            )

    def read(self) -> DataFrame:
        """Return the base table merged with any pending batches."""
        if self._is_folded():
            return self._table.read()
        return self._combine(
            union_by_name([self._table.read(), self._waiting.read().drop("batch")])
        ).select(*self.columns)

    def _is_folded(self) -> bool:
        last_compacted_id = self._table.last_change()
        return self._waiting.last_batch() <= (
            -1 if last_compacted_id is None else last_compacted_id
        )
