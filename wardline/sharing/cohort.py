"""Export a study cohort's raw records as extracts that a refresh can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.frames import union_by_name
from wardline.plans.bronze import DEFAULT_MANIFEST
from wardline.plans.layers import Layers
from wardline.plans.table_measures import filled_cells, row_count, total_chars
from wardline.session import run_concurrently
from wardline.sharing.records import PatientRecords
from wardline.sources.extracts import read_extract, write_extract
from wardline.sources.raw import BRONZE_PREFIX, RAW_TABLES, RawTables
from wardline.sources.scratch import create_scratch_folder
from wardline.studies.onset import labelled_stays


def extract_cohort(
    raw: RawTables, patients_df: DataFrame, destination: str, compression: str = "gzip"
) -> DataFrame:
    """Write the patients' `PatientRecords` as CSV extracts, overwriting existing ones, and return per-table metrics.

    `source_rows` counts the full source table. The other metrics are computed by reading the extract back. A
    refresh loads compressed part files directly; pass `compression="none"` for uncompressed output.
    """
    records = PatientRecords(patients_df, raw["encounters"])

    def export_table(table: str) -> DataFrame:
        source_df = raw.as_stored(table)
        path = f"{destination}/{DEFAULT_MANIFEST[BRONZE_PREFIX + table]}"
        write_extract(records.within(table, source_df), path, compression)
        extract_df = read_extract(raw.spark, path)
        source_cols = F.lit(table).alias("table_name"), F.lit(source_df.count()).cast(
            "long"
        ).alias("source_rows")
        return extract_df.agg(
            *source_cols, row_count(), filled_cells(extract_df), total_chars(extract_df)
        )

    return union_by_name(
        run_concurrently(raw.spark, export_table, filter(raw.locate, RAW_TABLES))
    )


def study_cohort_extract(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the raw records of all patients with kidney injury as extracts that a refresh can load.

    If any of a patient's stays has an onset, all of their stays are included.
    """
    layers = Layers.open(spark, data_dir)
    aki_stays_df = labelled_stays(layers.findings).filter("onset_time IS NOT NULL")
    return extract_cohort(
        layers.raw, aki_stays_df, destination or create_scratch_folder(spark)
    )
