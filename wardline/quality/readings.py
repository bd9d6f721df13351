"""Data quality checks for readings: malformed fields, duplicates, implausible values and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.cells import (
    extract_first_code,
    extract_quantity_value,
    extract_reference_id,
)
from wardline.functions.columns import any_of, evaluate_once, is_non_empty
from wardline.functions.times import DAY, MINUTE, elapsed, truncate_to_month, read_time
from wardline.operators.expand import count_duplicates
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.ranks import get_values_at_ranks
from wardline.plans.flatten import parse_readings, union_observations
from wardline.plans.rules import with_item_rule
from wardline.session import run_concurrently
from wardline.sources.raw import RawTables
from wardline.sources.scratch import materialize
from wardline.sources.store import TableStore

ACCEPTED_TABLE = "accepted_observations"
QUARANTINE_TABLE = "quarantined_observations"

_VERDICT_SQL = """CASE
    WHEN valuenum IS NULL THEN 'no_value'
    WHEN unit != expected_unit THEN 'other_unit'
    WHEN valuenum < min_value THEN 'too_low'
    WHEN valuenum > max_value THEN 'too_high'
    ELSE 'ok'
END"""


def build_failure_conditions() -> dict[str, Column]:
    """Build the validation checks for the unioned raw readings, as non-null booleans that are true on failure.

    A null quantity is valid. Only output records require a stay reference, as they have no patient reference.
    """
    is_output = F.col("source") == "outputevents"
    return {
        "bad_time": read_time("effectivedatetime").isNull(),
        "bad_value": F.isnotnull("valuequantity")
        & extract_quantity_value("valuequantity").isNull(),
        "bad_code": extract_first_code("code").isNull(),
        "bad_subject": ~is_output & ~is_non_empty(extract_reference_id("subject")),
        "bad_encounter": F.coalesce(extract_reference_id("encounter") == "", is_output),
    }


def observation_quarantine(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine malformed readings with their failure reasons instead of failing the job.

    Every raw reading is written to either `accepted_observations` or `quarantined_observations`. Validating once
    per table is cheaper than the sort that a single partitioned write would need. Returns the source, id and
    failure flags of the quarantined readings.
    """
    checks = build_failure_conditions()
    checked_df = union_observations(RawTables(spark, data_dir)).select(
        "*", evaluate_once(**checks)
    )
    is_invalid = F.expr(any_of(checks))
    tables = {
        QUARANTINE_TABLE: checked_df.filter(is_invalid),
        ACCEPTED_TABLE: checked_df.filter(~is_invalid).drop(*checks),
    }
    store = TableStore(spark, destination)
    quarantined_df, _ = run_concurrently(
        spark, lambda table: store.replace(table, tables[table]), tables
    )
    return quarantined_df.select("source", "id", *checks)


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or conflicting readings at the same timestamp, which inflate sums and fan out label rows.

    Returns one row per source, patient, stay, item and time with multiple readings. A single distinct id and
    value suggest a re-sent record; multiple values indicate a conflict.

    Nearly all readings have a unique key. Counting by an 8-byte hash filters those out, so the two distinct
    counts run only on the remainder. Grouping by the full key then resolves any hash collisions.
    """
    key_cols = ["source", "patient_id", "stay_id", "item_code", "charttime"]
    readings_df = parse_readings(
        union_observations(RawTables(spark, data_dir)), *key_cols, "id", "valuenum"
    )
    hashed_df = materialize(
        readings_df.dropna(subset=["item_code", "charttime"]).withColumn(
            "hash", F.xxhash64(*key_cols)
        )
    )
    duplicate_hashes_df = count_duplicates(hashed_df, "hash").filter("copies > 1")
    return (
        adaptive_skew_join(hashed_df, duplicate_hashes_df, ["hash"], "left_semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("valuenum").alias("value_count"),
            F.min("valuenum").alias("min_value"),
            F.max("valuenum").alias("max_value"),
        )
        .filter("row_count > 1")
    )


def reading_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate readings against their item rule's unit and range, which the derived tables do not enforce."""
    raw = RawTables(spark, data_dir)
    matched_df = with_item_rule(union_observations(raw), raw["item_rules"])
    return (
        parse_readings(
            matched_df,
            "measure",
            "expected_unit",
            "min_value",
            "max_value",
            "unit",
            "valuenum",
        )
        .groupBy("measure", "unit", F.expr(_VERDICT_SQL).alias("verdict"))
        .agg(
            F.count("*").alias("readings"),
            F.min("valuenum").alias("lowest"),
            F.max("valuenum").alias("highest"),
        )
    )


def charting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from measurement to storage per source and month, to size the refresh lookback window.

    Early rows were stored before they were measured, and late rows more than a day after. The median and the
    99th percentile are exact.
    """
    group_cols = ["source", "chart_month"]
    delays_df = (
        parse_readings(
            union_observations(RawTables(spark, data_dir)),
            "source",
            "charttime",
            "issued_at",
        )
        .dropna()
        .withColumns(
            {
                "chart_month": truncate_to_month("charttime"),
                "minutes": elapsed("charttime", "issued_at", MINUTE),
            }
        )
    )
    counts_df = materialize(count_duplicates(delays_df, *group_cols, "minutes"))
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.expr("sum(copies) AS readings"),
        F.expr("sum(IF(minutes < 0, copies, 0)) AS early_rows"),
        F.expr(f"sum(IF(minutes > {DAY // MINUTE}, copies, 0)) AS late_rows"),
        F.expr("max(minutes) AS max_minutes"),
    )
    rank_exprs = {
        "median_minutes": "(n + 1) div 2",
        "p99_minutes": "(99 * n + 99) div 100",
    }
    return totals_df.join(
        get_values_at_ranks(counts_df, group_cols, "minutes", rank_exprs), group_cols
    ).select(
        *group_cols, "readings", "early_rows", "late_rows", *rank_exprs, "max_minutes"
    )
