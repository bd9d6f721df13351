"""Data profiling for the raw tables: column statistics, value distributions and coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.columns import quote_identifier
from wardline.functions.times import truncate_to_month
from wardline.operators.expand import count_duplicates
from wardline.operators.frames import create_literal_df, union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import sum_measure
from wardline.operators.ranks import value_band
from wardline.operators.running import with_running_aggregates
from wardline.plans.flatten import parse_conditions, parse_readings, union_observations
from wardline.plans.rules import with_family
from wardline.session import run_concurrently
from wardline.sources.raw import RAW_TABLES, RawTables
from wardline.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Each HyperLogLog sketch has 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
FREQUENT_SUPPORT_DENOMINATOR = 200
DRIFT_BINS = 10

_KEY_AND_VALUE_PREFIX_PATTERN = r"'\w+':\s*(?:None|True|False|[^\s,}])?"
_VALUE_KIND_SQL = """CASE
    WHEN opening IN ('\\'', '"') THEN 'text'
    WHEN opening IN ('{', '[') THEN 'nested'
    WHEN opening IN ('True', 'False') THEN 'boolean'
    WHEN opening = 'None' THEN 'null'
    WHEN opening RLIKE '[-+.0-9]' THEN 'number'
    ELSE 'other'
END"""


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null, blank and exact distinct counts, and its min and max string length.

    Pre-aggregating by value distributes each column across all tasks and collapses duplicate values
    before the shuffle.
    """
    group_cols = ["table_name", "column_name"]
    counts_df = count_duplicates(
        union_by_name(_unpivot_cells(table, df) for table, df in tables.items()),
        *group_cols,
        "value",
    )
    # Add a zero-count null placeholder per column so that empty tables still appear in the profile.
    placeholders = [
        {"table_name": table, "column_name": name.lower(), "copies": 0}
        for table, df in tables.items()
        for name in df.columns
    ]
    placeholders_df = create_literal_df(
        counts_df.sparkSession,
        placeholders,
        "table_name string, column_name string, copies bigint",
    )
    return (
        union_by_name([counts_df, placeholders_df])
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
            F.expr("sum(IF(trim(value) = '', copies, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def _unpivot_cells(table: str, rows: DataFrame) -> DataFrame:
    strings_df = rows.selectExpr(
        *(
            f"string({quote_identifier(name)}) AS {quote_identifier(name.lower())}"
            for name in rows.columns
        )
    )
    return strings_df.unpivot([], None, "column_name", "value").withColumn(
        "table_name", F.lit(table)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven raw tables."""
    raw = RawTables(spark, data_dir)
    return profile_columns(
        dict(zip(RAW_TABLES, run_concurrently(spark, raw.as_stored, RAW_TABLES)))
    )


def nested_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in the raw tables' nested columns by value type.

    Nested values have no declared schema. The profile reveals keys that no job reads, such as a value's
    comparator, and keys with inconsistent types, such as numbers stored as strings.
    """
    raw = RawTables(spark, data_dir)
    unpivoted_df = union_by_name(
        map(
            _unpivot_cells,
            RAW_TABLES,
            run_concurrently(spark, raw.as_stored, RAW_TABLES),
        )
    )
    nested_df = count_duplicates(
        unpivoted_df.filter("left(value, 1) IN ('{', '[')"),
        "table_name",
        "column_name",
        "value",
    )
    return (
        nested_df.withColumn(
            "entry",
            F.explode(
                F.regexp_extract_all("value", F.lit(_KEY_AND_VALUE_PREFIX_PATTERN), 0)
            ),
        )
        .withColumn("key", F.regexp_extract("entry", r"\w+", 0))
        .withColumn("opening", F.regexp_extract("entry", r":\s*(.*)", 1))
        .groupBy(
            "table_name",
            "column_name",
            "key",
            F.expr(_VALUE_KIND_SQL).alias("value_kind"),
        )
        .agg(F.sum("copies").alias("occurrences"))
    )


def item_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each item's monthly drift from its overall distribution, for example after an assay change.

    Values are binned into exact deciles per item, with ties assigned by their midrank. `drift` is the total
    variation distance, from 0 to 1: the fraction of the month's readings that would have to change bins to
    match the overall distribution. Sampling noise inflates it in months with few `readings`.
    """
    item_keys = ["source", "item_code"]
    readings_df = parse_readings(
        union_observations(RawTables(spark, data_dir)),
        *item_keys,
        "charttime",
        "valuenum",
    )
    monthly_df = readings_df.dropna().withColumn(
        "chart_month", truncate_to_month("charttime")
    )
    by_value = count_duplicates(
        monthly_df, *item_keys, "valuenum", "chart_month"
    ).groupBy(*item_keys, "valuenum")
    counts_df = by_value.agg(
        F.sum("copies").alias("ties"),
        F.expr("collect_list(struct(chart_month, copies)) AS months"),
    )
    counts_df = materialize(counts_df)
    ranked_df = with_running_aggregates(
        counts_df,
        item_keys,
        ["valuenum"],
        value_band("valuenum"),
        {"reached": sum_measure("ties")},
    )

    def count_readings_by(*partition_cols: str) -> Column:
        return F.sum("copies").over(Window.partitionBy(*item_keys, *partition_cols))

    return (
        adaptive_skew_join(
            ranked_df,
            counts_df.groupBy(*item_keys).agg(F.sum("ties").alias("total")),
            item_keys,
        )
        .withColumn(
            "bin", F.expr(f"{DRIFT_BINS} * (2 * reached - ties) div (2 * total)")
        )
        .select(*item_keys, "bin", "total", F.inline("months"))
        .groupBy(*item_keys, "chart_month", "bin", "total")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "excess",
            F.col("copies") / count_readings_by("chart_month")
            - count_readings_by("bin") / F.col("total"),
        )
        .groupBy(*item_keys, "chart_month")
        .agg(
            F.sum("copies").alias("readings"),
            F.expr("sum(greatest(excess, 0)) AS drift"),
        )
    )


def approx_item_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per item and unit, to set plausible ranges and detect mixed units."""
    readings_df = parse_readings(
        union_observations(RawTables(spark, data_dir)),
        "source",
        "item_code",
        "unit",
        "valuenum",
    )
    quantiles = F.percentile_approx(
        "valuenum", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings_df.dropna(subset=["item_code", "valuenum"])
        .groupBy("source", "item_code", "unit")
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def approx_patients_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and stays per chart or lab item, to see which items can support a study.

    Returns one row per item and month, plus a rollup row per item with a null `chart_month`. The rollup merges
    the monthly HyperLogLog sketches, which avoids double counting and a second scan of the readings.
    """
    observations_df = union_observations(
        RawTables(spark, data_dir), ("chartevents", "labevents")
    )
    id_cols = {"patients": "patient_id", "stays": "stay_id"}
    monthly_df = (
        parse_readings(observations_df, "item_code", "charttime", *id_cols.values())
        .dropna(subset=["item_code", "charttime"])
        .groupBy("item_code", truncate_to_month("charttime").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            *(
                F.hll_sketch_agg(F.nullif(key, F.lit("")), SKETCH_BITS).alias(name)
                for name, key in id_cols.items()
            ),
        )
    )
    return (
        monthly_df.withColumn("chart_month", F.expr("explode(array(month, NULL))"))
        .groupBy("item_code", "chart_month")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that make up at least 0.5% of all diagnoses, and whether any diagnosis family covers them.

    The counts are exact: code cardinality is low enough that partial aggregation is cheaper than a sketch.
    """
    raw = RawTables(spark, data_dir)
    code_keys = ["icd_system", "icd_code"]
    counts_df = materialize(
        count_duplicates(
            parse_conditions(raw["conditions"], *code_keys).dropna(), *code_keys
        )
    )
    frequent_df = (
        counts_df.withColumn("total_rows", counts_df.agg(F.sum("copies")).scalar())
        .filter(f"copies * {FREQUENT_SUPPORT_DENOMINATOR} >= total_rows")
        .withColumnRenamed("copies", "estimated_rows")
    )
    matched_df = with_family(
        frequent_df.select(*code_keys), raw["diagnosis_rules"], spread_by="icd_code"
    )
    covered_df = matched_df.select(*code_keys, F.lit(True).alias("covered")).distinct()
    return frequent_df.join(covered_df, code_keys, "left").fillna({"covered": False})
