"""Export the derived tables for researchers, with pseudonymized ids and shifted dates.

Pseudonyms and date shifts are derived from a secret. Releases that share it can be linked, and anyone who knows it
can test candidate ids. The secret appears in Spark query plans, so treat the event log as equally sensitive.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.times import DAY, add_intervals
from wardline.operators.joins import adaptive_skew_join
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.session import run_concurrently
from wardline.sources.files import SharedPath
from wardline.sources.scratch import scratch_scope
from wardline.sources.store import MissingInputError, TableStore

SECRET_VARIABLE = "WARDLINE_RELEASE_SECRET"
# This value is public, so it is the default only for trial releases to scratch space.
TRIAL_SECRET = "release-1"
MAX_SHIFT_DAYS = 365
MAX_AGE = 90


def pseudonymize(df: DataFrame, stays_df: DataFrame, secret: str) -> DataFrame:
    """Hash ids, shift timestamps and cap ages in a derived table, keeping only rows that match a stay with a patient.

    All of a patient's timestamps shift back by the same offset of 1 to 365 days, which preserves intervals.
    """

    def hash_with_secret(namespace: str, column: str) -> Column:
        return F.sha2(F.concat(F.lit(f"{secret}:{namespace}:"), column), 256)

    join_key = "stay_id" if "stay_id" in df.columns else "patient_id"
    shift_days = (
        1
        + F.conv(
            F.substring(hash_with_secret("shift", "patient_id"), 1, 8), 16, 10
        ).cast("long")
        % MAX_SHIFT_DAYS
    )
    pseudonyms_df = (
        stays_df.filter("patient_id != ''")
        .select(*{join_key, "patient_id"})
        .distinct()
        .select(
            join_key,
            hash_with_secret("stay", join_key),
            hash_with_secret("patient", "patient_id"),
            shift_days,
        )
        .toDF(join_key, "_stay", "_patient", "_days")
    )
    replacements = {
        "stay_id": F.col("_stay"),
        "patient_id": F.col("_patient"),
        "age": F.expr(f"IF(age > {MAX_AGE}, {MAX_AGE}, age)"),
        **{
            name: add_intervals(name, "-_days", DAY)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        },
    }
    joined_df = adaptive_skew_join(df, pseudonyms_df, [join_key])
    return joined_df.select(
        *(replacements.get(name, F.col(name)).alias(name) for name in df.columns)
    )


def pseudonymized_release(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write the derived tables with pseudonymized ids, per-patient date shifts and capped ages.

    Writing to a `destination` overwrites any previous release and requires a `secret`, which defaults to the
    WARDLINE_RELEASE_SECRET environment variable. Returns one row per released stay, read back from the output.
    """
    secret = secret or (
        os.environ.get(SECRET_VARIABLE) if destination else TRIAL_SECRET
    )
    if not secret:
        raise MissingInputError(f"A release needs a secret: set {SECRET_VARIABLE}.")
    release_store = TableStore(spark, destination)
    if release_store.root.is_same(SharedPath(spark, data_dir)):
        raise ValueError("A release into the store itself would overwrite its tables.")

    with scratch_scope(spark):
        layers = Layers.open(spark, data_dir).hold("stays", "creatinine")
        tables = {name: getattr(layers, table) for table, name in SILVER_TABLES.items()}
        release_tables = {
            name: pseudonymize(df, layers.stays, secret) for name, df in tables.items()
        }
        run_concurrently(
            spark,
            lambda name: release_store.replace(name, release_tables[name]),
            release_tables,
        )
    return _summarize_released_stays(release_store)


def _summarize_released_stays(release_store: TableStore) -> DataFrame:
    stays_df, labels_df, vitals_df = (
        release_store.read(SILVER_TABLES[table])
        for table in ("stays", "labels", "vitals")
    )
    first_aki_time = F.expr("min(charttime) FILTER (WHERE is_aki) AS first_aki_time")
    return (
        stays_df.join(
            labels_df.groupBy("stay_id").agg(
                F.count("*").alias("label_rows"), first_aki_time
            ),
            "stay_id",
            "left",
        )
        .join(
            vitals_df.groupBy("stay_id").agg(F.count("*").alias("vital_rows")),
            "stay_id",
            "left",
        )
        .fillna(0, subset=["label_rows", "vital_rows"])
        .select(
            "stay_id",
            "patient_id",
            "age",
            "intime",
            "outtime",
            "label_rows",
            "vital_rows",
            "first_aki_time",
        )
    )
