"""Streaming ingestion of chart files into a raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.times import truncate_to_day, read_time
from wardline.operators.frames import union_by_name
from wardline.operators.sieve import BloomFilter
from wardline.plans.flatten import parse_readings
from wardline.sources.logs import BatchLog
from wardline.sources.partitioned import partitions_of
from wardline.sources.raw import RAW_COLUMNS, SCHEMAS
from wardline.streaming.base import StreamJob, StreamSettings

_CHART_COLUMNS = RAW_COLUMNS["chartevents"]


class ChartIngest(StreamJob):
    """Deduplicate incoming chart records and append them to a raw table.

    Rows that match on all columns are duplicates, however far apart they arrive. Duplicates share timestamps,
    so a batch is checked only against its target partitions. Shuffling row hashes identifies most records
    as new, and only the remaining candidates are shuffled in full and compared on all columns.

    The table is partitioned by issue time, falling back to measurement time if that cannot be parsed. A reading
    charted weeks late therefore lands in the latest partition, and only re-sent records touch older ones.
    """

    name = "chart_ingest"

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        definitions: Definitions = DEFAULT_DEFINITIONS,
    ):
        super().__init__(spark, settings, definitions)
        schema = f"{SCHEMAS['chartevents']}, filed_at timestamp_ntz"
        self._records = BatchLog(
            spark, self.folder("chartevents"), schema, self.by_time("filed_at")
        )

    def source(self) -> DataFrame:
        return self.arriving("chartevents")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self._records.read(
            partitions_of(_with_filed_at(batch_df), self._records.partitioning),
            before=batch_id,
        )
        self._records.append(
            _with_filed_at(_deduplicate_new_records(batch_df, existing)), batch_id
        )

    def result(self) -> DataFrame:
        return self._records.read().select(*_CHART_COLUMNS)


def _with_filed_at(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "filed_at", F.coalesce(read_time("issued"), read_time("effectivedatetime"))
    )


def _deduplicate_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct records in `incoming` that are not in `existing`."""
    records = union_by_name(
        [
            incoming.withColumn("_new", F.lit(True)),
            existing.select(*_CHART_COLUMNS, F.lit(False).alias("_new")),
        ]
    )
    row_hash = F.xxhash64(*_CHART_COLUMNS)
    duplicate_hashes = (
        records.groupBy(row_hash.alias("digest")).count().filter("count > 1")
    )
    flagged = BloomFilter(duplicate_hashes, F.col("digest")).mark(
        records, row_hash, "_doubtful"
    )
    deduplicated = (
        flagged.filter("_doubtful")
        .groupBy(*_CHART_COLUMNS)
        .agg(F.min("_new").alias("_new"))
    )
    return (
        union_by_name([flagged.filter("NOT _doubtful"), deduplicated])
        .filter("_new")
        .select(*_CHART_COLUMNS)
    )


def compute_daily_volume(chart_events: DataFrame) -> DataFrame:
    """Count raw chart rows, non-null values and distinct stays per UTC day. Unparseable times get a null day."""
    return (
        parse_readings(chart_events, "stay_id", "charttime", "valuenum")
        .groupBy(truncate_to_day("charttime").alias("chart_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("valuenum").alias("value_rows"),
            F.expr("count(DISTINCT nullif(stay_id, '')) AS stay_count"),
        )
    )
