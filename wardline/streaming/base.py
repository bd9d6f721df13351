"""Shared infrastructure for streaming jobs: file sources, checkpoints and table layout.

Readings can arrive up to a month late and must never be dropped, so no watermark could safely evict state.
Jobs therefore avoid Spark's state store, where state would grow unbounded. They keep state in their own
tables instead, partitioned so that each micro-batch reads and rewrites only the affected days.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.sources.extracts import HEADER_CHECK_OPTIONS, CSV_READ_OPTIONS
from wardline.sources.partitioned import TimePartitioning
from wardline.sources.raw import SCHEMAS


@dataclass(frozen=True)
class StreamSettings:
    """Source and sink settings for a streaming job.

    Attributes:
        inbox: Landing directory with one subdirectory per raw table, such as `labevents`. Move files in once complete.
        destination: Shared directory for the job's tables and checkpoint, which must be kept together.
        file_format: 'parquet' or 'csv'. CSV files must have the table's declared columns in schema order.
        files_per_batch: Maximum number of files per table in a micro-batch. Defaults to all available files.
        partition_days: Days per partition for time-partitioned tables. Cannot be changed after the first run.
        buckets: Number of buckets for hash-partitioned tables. Cannot be changed after the first run.
    """

    inbox: str
    destination: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    partition_days: int = 1
    buckets: int = 256


class StreamJob(ABC):
    """Base class for streaming jobs that merge micro-batches into tables and resume from a checkpoint.

    On restart, Spark replays the uncommitted batch with the same batch ID, so `apply` must be idempotent
    per batch ID. The tables in `sources.partitioned` and `sources.logs` provide this guarantee.
    """

    name: str
    # Whether the constructor also takes the cohort of stays as a static DataFrame.
    needs_stays = False

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        self.spark = spark
        self.settings = settings
        self.definitions = definitions

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream with all stateless transformations applied."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch from `source` into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of all batches processed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.source().writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", self.folder("checkpoint")).start()

    def catch_up(self) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start().awaitTermination()

    def arriving(self, table: str) -> DataFrame:
        """Read a raw table as a file stream with its declared schema."""
        settings = self.settings
        reader = self.spark.readStream.format(settings.file_format).schema(
            SCHEMAS[table]
        )
        if settings.file_format == "csv":
            reader = reader.options(**CSV_READ_OPTIONS, **HEADER_CHECK_OPTIONS)
        if settings.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
        return reader.load(f"{settings.inbox}/{table}")

    def folder(self, subdir: str) -> str:
        """Return the path of one of this job's tables or of its checkpoint."""
        return f"{self.settings.destination}/{self.name}/{subdir}"

    def by_time(self, time_col: str) -> TimePartitioning:
        """Return a time partitioning on `time_col` using the configured `partition_days`."""
        return TimePartitioning(time_col, self.settings.partition_days)
