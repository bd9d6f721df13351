"""Erase patients from a store, including their linked records and derived data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.frames import create_literal_df
from wardline.operators.joins import adaptive_skew_join
from wardline.plans.layers import DEFINITIONS_TABLE, SILVER_TABLES
from wardline.plans.silver import build_layer, check_raw_tables
from wardline.plans.table_measures import MetricsCollectingStore, filled_cells
from wardline.quality.integrity import resolve_persons
from wardline.session import run_concurrently
from wardline.sharing.records import PatientRecords
from wardline.sources.raw import BRONZE_PREFIX, RAW_TABLES, RawTables
from wardline.sources.scratch import scratch_scope
from wardline.sources.store import MissingInputError

logger = logging.getLogger(__name__)

# These tables resolve the ids to erase, so they are processed last to let an interrupted erasure be retried.
_ERASED_LAST = ("encounters", "patients")
_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, row_count bigint, filled_cells bigint"
)


def erase_patients(
    spark: SparkSession, store_dir: str, request_df: DataFrame
) -> DataFrame:
    """Erase the patients listed in the `patient_id` column, and return each table's row count before and after.

    Linked records of the same persons are also erased. Their `PatientRecords` are deleted from the raw tables, and
    the derived tables are rebuilt, since other stays may lose a reading. The operation is idempotent. Other
    tables in the store are left unchanged and listed in a warning.
    """
    raw = RawTables(spark, store_dir)
    store = MetricsCollectingStore(spark, store_dir, filled_cells)
    check_raw_tables(raw)
    if non_bronze_tables := [
        table for table in RAW_TABLES if (store.root / f"{table}.parquet").exists()
    ]:
        raise MissingInputError(
            f"Nothing was erased, because {', '.join(non_bronze_tables)} did not come from a refresh."
        )
    raw_tables = list(filter(raw.locate, RAW_TABLES))
    tables = [*(BRONZE_PREFIX + table for table in raw_tables), *SILVER_TABLES.values()]
    existing_tables = store.names()
    counts_before = run_concurrently(
        spark,
        lambda table: store.read(table).count() if table in existing_tables else 0,
        tables,
    )

    with scratch_scope(spark):
        records = PatientRecords(
            _with_linked_records(request_df, raw), raw["encounters"]
        )

        def erase_from_table(table: str) -> None:
            store.replace(
                BRONZE_PREFIX + table, records.outside(table, raw.as_stored(table))
            )

        run_concurrently(
            spark,
            erase_from_table,
            [table for table in raw_tables if table not in _ERASED_LAST],
        )
        for table in _ERASED_LAST:
            erase_from_table(table)
        build_layer(raw, store)

    if other_tables := sorted(set(existing_tables) - {*tables, DEFINITIONS_TABLE}):
        logger.warning(
            "These tables may still hold erased patients, and must be made anew: %s.",
            ", ".join(other_tables),
        )
    report = [
        {"table_name": name, "rows_before": count, **store.measures(name)}
        for name, count in zip(tables, counts_before)
    ]
    return create_literal_df(spark, report, _REPORT_SCHEMA).withColumnRenamed(
        "row_count", "rows_after"
    )


def _with_linked_records(request_df: DataFrame, raw: RawTables) -> DataFrame:
    requested_ids_df = request_df.selectExpr(
        "string(patient_id) AS patient_id"
    ).distinct()
    persons_df = resolve_persons(raw["patients"], raw["encounters"])
    person_ids_df = (
        persons_df.join(requested_ids_df, "patient_id", "left_semi")
        .select("person_id")
        .distinct()
    )
    return (
        adaptive_skew_join(persons_df, person_ids_df, ["person_id"], "left_semi")
        .select("patient_id")
        .union(requested_ids_df)
    )
