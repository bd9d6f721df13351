"""Ingest CSV extracts into bronze tables, and export those tables to CSV for inspection."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from wardline.functions.columns import quote_identifier
from wardline.functions.times import (
    truncate_to_day,
    read_time,
    to_timestamp_ltz,
    to_timestamp_ntz,
)
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.plans.table_measures import (
    MetricsCollectingStore,
    column_count,
    filled_cells,
    row_count,
    total_chars,
)
from wardline.session import run_concurrently
from wardline.sources.extracts import open_extract, read_extract, write_extract
from wardline.sources.files import SharedPath
from wardline.sources.raw import BRONZE_PREFIX, RAW_TABLES, TIME_COLUMNS
from wardline.sources.store import TableStore

logger = logging.getLogger(__name__)

DEFAULT_MANIFEST = {BRONZE_PREFIX + table: f"{table}.csv" for table in RAW_TABLES}

_INGEST_REPORT_SCHEMA = "table_name string, status string, row_count bigint, column_count int, filled_cells bigint, total_chars bigint"
_EXPORT_REPORT_SCHEMA = (
    "table_name string, row_count bigint, column_count int, filled_cells bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


class ExtractError(RuntimeError):
    """Raised when an extract cannot be loaded."""


def load_extracts(
    extract_dir: str,
    store: TableStore,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    csv_options: Mapping[str, str] | None = None,
    parse_timestamps: bool = False,
) -> dict[str, DataFrame]:
    """Create or overwrite one table per manifest entry, and return the loaded tables.

    The manifest maps table names to files or directories of part files in `extract_dir`. All rows and columns are
    loaded as strings; only empty strings become null. With `parse_timestamps`, the `TIME_COLUMNS` are stored as
    `timestamp_ltz` instead. A missing extract is skipped with a warning, and a corrupt one raises `ExtractError`.
    In both cases, any existing table of that name is left unchanged.
    """

    def load_table(table: str) -> DataFrame | None:
        extract_path = SharedPath(store.spark, extract_dir) / manifest[table]
        if not extract_path.exists():
            logger.warning("%s is missing, so %s stays as it is.", extract_path, table)
            return None
        try:
            with open_extract(
                store.spark, str(extract_path), **(csv_options or {})
            ) as df:
                return store.replace(
                    table, with_zoned_times(df) if parse_timestamps else df
                )
        except Py4JJavaError as error:
            raise ExtractError(
                f"{extract_path} could not be loaded, so {table} stays as it is."
            ) from error

    results = zip(manifest, run_concurrently(store.spark, load_table, manifest))
    return {table: df for table, df in results if df is not None}


def ingest_extracts(
    spark: SparkSession,
    extract_dir: str,
    destination: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    csv_options: Mapping[str, str] | None = None,
    parse_timestamps: bool = False,
) -> DataFrame:
    """Load the extracts and report each manifest entry as 'loaded' (with table size metrics) or 'missing'."""
    store = MetricsCollectingStore(spark, destination, filled_cells, total_chars)
    loaded_tables = load_extracts(
        extract_dir, store, manifest, csv_options, parse_timestamps
    )
    report = {table: {"table_name": table, "status": "missing"} for table in manifest}
    for table, df in loaded_tables.items():
        report[table].update(
            store.measures(table), status="loaded", column_count=len(df.columns)
        )
    return create_literal_df(spark, report.values(), _INGEST_REPORT_SCHEMA)


def with_zoned_times(raw_df: DataFrame) -> DataFrame:
    """Parse the `TIME_COLUMNS` of a raw table as `timestamp_ltz`. Unparseable values become null."""
    time_columns = [name for name in raw_df.columns if name.lower() in TIME_COLUMNS]
    utc_df = raw_df.withColumns({name: read_time(name) for name in time_columns})
    return utc_df.withColumns({name: to_timestamp_ltz(name) for name in time_columns})


def export_tables(
    spark: SparkSession,
    store_dir: str,
    export_dir: str,
    prefix: str = BRONZE_PREFIX,
    compression: str = "none",
) -> DataFrame:
    """Export each stored table whose name starts with `prefix` to a directory of CSV part files for inspection.

    `timestamp_ltz` columns are written in UTC without an offset, so spreadsheets can parse them. Report metrics
    are computed by reading the export back; `first_time` and `last_time` are the minimum and maximum across
    those columns. If no table matches, nothing is written and the report is empty.

    Uncompressed CSV is many times the size of the stored tables, so use `compression="gzip"` for a large store.
    """
    store = TableStore(spark, store_dir)
    export_store = TableStore(spark, export_dir)
    if export_store.root.is_same(store.root):
        raise ValueError("An export into the store itself would overwrite its tables.")
    tables = store.names(prefix)
    if not tables:
        logger.warning(
            "There is no table named %s* in %s, so nothing is exported.",
            prefix,
            store_dir,
        )

    def write_table(table: str) -> DataFrame:
        return _export_table(
            table, store.read(table), export_store.path(table), compression
        )

    return union_by_name(
        [
            create_literal_df(spark, [], _EXPORT_REPORT_SCHEMA),
            *run_concurrently(spark, write_table, tables),
        ]
    )


def summarize_export_by_day(
    spark: SparkSession, export_dir: str, tables: Iterable[str]
) -> DataFrame:
    """Return the daily row count and min/max timestamp for each of the `TIME_COLUMNS` in the exported tables."""

    def unpivot_time_columns(table: str) -> DataFrame:
        exported_df = read_extract(spark, TableStore(spark, export_dir).path(table))
        time_structs = [
            F.struct(
                F.lit(name.lower()).alias("column_name"), read_time(name).alias("time")
            )
            for name in exported_df.columns
            if name.lower() in TIME_COLUMNS
        ]
        time_array = F.array(*time_structs).cast(
            "array<struct<column_name: string, time: timestamp_ntz>>"
        )
        return exported_df.select(
            F.lit(table).alias("table_name"), F.inline(time_array)
        )

    return (
        union_by_name(run_concurrently(spark, unpivot_time_columns, tables))
        .groupBy(
            "table_name", "column_name", truncate_to_day("time").alias("export_day")
        )
        .agg(
            row_count(),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def _export_table(table: str, df: DataFrame, path: str, compression: str) -> DataFrame:
    ltz_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    write_extract(
        df.withColumns(
            {name: to_timestamp_ntz(quote_identifier(name)) for name in ltz_columns}
        ),
        path,
        compression,
    )

    exported_df = read_extract(df.sparkSession, path)
    timestamps = F.array(*map(read_time, ltz_columns)).cast("array<timestamp_ntz>")
    return exported_df.withColumn("_times", timestamps).agg(
        F.lit(table).alias("table_name"),
        row_count(),
        column_count(exported_df),
        filled_cells(exported_df),
        F.min(F.array_min("_times")).alias("first_time"),
        F.max(F.array_max("_times")).alias("last_time"),
    )
