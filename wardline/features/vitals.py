"""Vital sign features: stay resolution, resampling, rolling statistics and label alignment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    interval_literal,
    add_intervals,
    count_full_intervals,
)
from wardline.operators.expand import explode_range
from wardline.operators.frames import union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import max_measure, min_measure, sum_measure
from wardline.operators.neighbours import latest_within, next_within
from wardline.operators.trailing import with_rolling_aggregates
from wardline.plans.derive import (
    match_to_stays,
    select_vital_readings,
    filter_within_stay,
)
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize

# Maps each vital type to its column name in wide-format tables.
WIDE_COLUMNS = {"heart_rate": "heart_rate", "map": "mean_pressure", "bun": "bun"}


def vital_value(vital_type: str) -> Column:
    """Return `valuenum` for rows of the given vital type, and null otherwise."""
    return F.expr(f"IF(vital_type = '{vital_type}', valuenum, NULL)")


def resolve_single_stay(
    readings: DataFrame,
    periods: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Select vital signs from the unioned raw readings and assign each to at most one stay.

    A reading with its own stay id keeps it. Otherwise it is assigned to the matching stay that started most
    recently or, if none has started yet, the one that starts first. Ties are broken by the smallest stay id.
    """
    join_keys = ["patient_id", "charttime"]
    assigned = select_vital_readings(
        readings.filter("encounter IS NOT NULL"),
        definitions,
        "source",
        "id",
        "stay_id",
        "charttime",
    )
    unassigned = materialize(
        select_vital_readings(
            readings.filter("encounter IS NULL"),
            definitions,
            "source",
            "id",
            *join_keys,
        )
    )
    best_matches = (
        match_to_stays(unassigned.select(*join_keys).distinct(), periods, definitions)
        .groupBy(*join_keys)
        .agg(
            F.expr(
                "min(struct(intime > charttime, abs(charttime - intime), fitting_stay)).fitting_stay AS stay_id"
            )
        )
    )
    resolved = {
        "encounter": assigned.filter("stay_id != ''"),
        "time": adaptive_skew_join(unassigned, best_matches, join_keys),
    }
    columns = ["source", "id", "stay_id", "charttime", "valuenum", "vital_type"]
    return union_by_name(
        df.select(*columns, F.lit(method).alias("resolved_by"))
        for method, df in resolved.items()
    )


def vitals_single_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each vital reading to one stay, avoiding the duplicates caused by adjacent stays."""
    layers = Layers.open(spark, data_dir)
    return resolve_single_stay(
        layers.chart_and_labs, layers.periods, layers.definitions
    )


def resample_hourly(vitals: DataFrame, periods: DataFrame) -> DataFrame:
    """Return one row per stay and hour with the mean of each vital sign, forward-filling missing values.

    Only hours with readings and the first hour of each stay are shuffled and sorted. Each is then exploded to
    cover the empty hours that follow it, which avoids a join against the full grid.
    """
    observed = filter_within_stay(vitals, periods).withColumn(
        "hour", count_full_intervals("intime", "charttime", HOUR)
    )
    first_hours = periods.filter("intime <= outtime").selectExpr(
        "stay_id", "intime", "outtime", "0L AS hour"
    )
    hourly_means = (
        union_by_name([observed, first_hours])
        .groupBy("stay_id", "intime", "outtime", "hour")
        .agg(
            F.count("valuenum").alias("readings"),
            *(
                F.avg(vital_value(vital_type)).alias(name)
                for vital_type, name in WIDE_COLUMNS.items()
            ),
        )
    )
    stay_window = Window.partitionBy("stay_id").orderBy("hour")
    filled_columns = {
        name: F.last(name, ignorenulls=True).over(stay_window)
        for name in WIDE_COLUMNS.values()
    }
    valid_until = F.coalesce(
        F.lead("hour").over(stay_window) - 1,
        count_full_intervals("intime", "outtime", HOUR),
    )
    hour_ranges = hourly_means.withColumns(
        {**filled_columns, "valid_until": valid_until}
    )
    return explode_range(hour_ranges, "hour_no", "hour", "valid_until").select(
        "stay_id",
        F.col("hour_no").cast("int"),
        add_intervals("intime", "hour_no", HOUR).alias("hour_start"),
        F.expr("IF(hour_no = hour, readings, 0) AS readings"),
        *filled_columns,
    )


def hourly_vitals_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular vital series to one wide row per stay and hour, forward-filling missing values."""
    layers = Layers.open(spark, data_dir)
    return resample_hourly(layers.vitals, layers.periods)


def with_latest_vitals(
    events: DataFrame, vitals: DataFrame, max_age: timedelta = 24 * HOUR
) -> DataFrame:
    """As-of join the latest value and time of each vital sign to each (stay_id, charttime). Ties use the minimum."""
    wide_vitals = vitals.groupBy("stay_id", "charttime").agg(
        *(
            F.min(vital_value(vital_type)).alias(name)
            for vital_type, name in WIDE_COLUMNS.items()
        )
    )
    return latest_within(
        events,
        wide_vitals,
        "stay_id",
        "charttime",
        list(WIDE_COLUMNS.values()),
        max_age,
    )


def vitals_at_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the latest heart rate, pressure and urea nitrogen of the past 24 hours to every label timestamp."""
    layers = Layers.open(spark, data_dir)
    timestamped_findings = layers.findings.filter("charttime IS NOT NULL")
    labels = timestamped_findings.groupBy("stay_id", "charttime").agg(
        F.bool_or("is_aki").alias("is_aki")
    )
    return with_latest_vitals(labels, layers.vital_values)


def compute_trailing_statistics(
    vitals: DataFrame, lookback: timedelta = 6 * HOUR
) -> DataFrame:
    """Compute the count, mean, min and max of each vital sign over a trailing window at each reading time."""
    series_keys = ["stay_id", "vital_type"]
    timestamp_stats = (
        vitals.filter("charttime IS NOT NULL")
        .groupBy(*series_keys, "charttime")
        .agg(
            F.count("*").alias("copies"),
            F.sum("valuenum").alias("sum_now"),
            F.min("valuenum").alias("min_now"),
            F.max("valuenum").alias("max_now"),
        )
    )
    measures = {
        "readings": sum_measure("copies", lookback),
        "sum_value": sum_measure("sum_now", lookback),
        "min_value": min_measure("min_now", lookback),
        "max_value": max_measure("max_now", lookback),
    }
    return with_rolling_aggregates(
        timestamp_stats, series_keys, "charttime", measures
    ).selectExpr(
        *series_keys,
        "charttime",
        "readings",
        "sum_value / readings AS mean_value",
        "min_value",
        "max_value",
    )


def rolling_vital_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing six-hour statistics of each vital sign at every reading time."""
    return compute_trailing_statistics(Layers.open(spark, data_dir).vitals)


def compute_time_below_threshold(
    vitals: DataFrame,
    periods: DataFrame,
    vital_type: str,
    threshold: float,
    max_hold: timedelta,
) -> DataFrame:
    """Compute a vital sign's duration and area below a threshold, and its time-weighted mean, per stay.

    The minimum value at each timestamp is carried forward until the next reading or discharge, up to `max_hold`.
    """
    min_readings = (
        filter_within_stay(vitals.filter(F.col("vital_type") == vital_type), periods)
        .groupBy("stay_id", "outtime", "charttime")
        .agg(F.min("valuenum").alias("value"))
    )
    interval_end = (
        f"least(next_time, outtime, charttime + {interval_literal(max_hold)})"
    )
    intervals = next_within(
        min_readings, "stay_id", "charttime", "value", max_hold
    ).withColumn("minutes", elapsed("charttime", interval_end, MINUTE))
    value, minutes = F.col("value"), F.col("minutes")
    return intervals.groupBy("stay_id").agg(
        F.sum(minutes).alias("covered_minutes"),
        F.sum(F.when(value < threshold, minutes).otherwise(0.0)).alias("low_minutes"),
        F.sum(F.greatest(threshold - value, F.lit(0.0)) * minutes).alias("low_area"),
        F.try_divide(F.sum(value * minutes), F.sum(minutes)).alias("weighted_mean"),
    )


def hypotension_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duration and severity of hypotension (mean arterial pressure below 65 mmHg) per stay."""
    layers = Layers.open(spark, data_dir)
    return compute_time_below_threshold(
        layers.vital_values, layers.periods, "map", threshold=65.0, max_hold=2 * HOUR
    )
