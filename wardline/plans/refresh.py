"""Batch pipeline entry point: build all bronze and silver tables from a directory of CSV extracts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from wardline.definitions import Definitions
from wardline.operators.frames import create_literal_df
from wardline.plans.bronze import DEFAULT_MANIFEST, load_extracts
from wardline.plans.silver import build_layer
from wardline.plans.table_measures import MetricsCollectingStore, filled_cells
from wardline.sources.raw import RawTables

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, layer string, status string, row_count bigint, filled_cells bigint"


def refresh(
    spark: SparkSession,
    extract_dir: str,
    destination: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    csv_options: Mapping[str, str] | None = None,
    definitions: Definitions | None = None,
    on_stored: Callable[[str], None] | None = None,
    typed_times: bool = False,
    constraints: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load the extracts into `destination` and rebuild the silver tables from the raw tables stored there.

    Each table is replaced atomically, so a failed or interrupted run is safe to retry.
    If an extract is missing, its existing table is reused and reported as 'kept' instead of 'rebuilt'. If there is
    no existing table, the run fails before the silver build, except for medications, which no silver table reads.

    Args:
        manifest: Maps each raw table to its file or directory in `extract_dir`.
        csv_options: Overrides for Spark's CSV reader.
        definitions: New definitions for the store. Defaults to the store's current definitions.
        on_stored: Callback invoked with the name of each silver table after it is written.
        typed_times: Store the plain time columns of the raw tables as timestamps, which are exported in UTC.
        constraints: Maps a silver table name to a predicate that every row must satisfy for it to be replaced.

    Returns:
        One row per stored table, with its row count and non-null cell count at the end of this run.
    """
    start_time = time.monotonic()
    store = MetricsCollectingStore(spark, destination, filled_cells)
    loaded_tables = load_extracts(
        extract_dir, store, manifest, csv_options, typed_times
    )
    reused_tables = [
        table
        for table in store.names()
        if table in manifest and table not in loaded_tables
    ]
    silver_tables = build_layer(
        RawTables(spark, destination), store, definitions, on_stored, constraints
    )

    table_groups = (
        ("bronze", "rebuilt", loaded_tables),
        ("bronze", "kept", reused_tables),
        ("silver", "rebuilt", silver_tables),
    )
    report_rows = [
        {"table_name": table, "layer": layer, "status": status, **store.measures(table)}
        for layer, status, tables in table_groups
        for table in tables
    ]
    for row in report_rows:
        logger.info("%(table_name)s: %(row_count)d rows, %(status)s.", row)
    logger.info("The refresh took %.1f seconds.", time.monotonic() - start_time)
    return create_literal_df(spark, report_rows, _REPORT_SCHEMA)
