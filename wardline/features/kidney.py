"""Kidney function time series: creatinine changes, the BUN-to-creatinine ratio and fluid balance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.times import (
    DAY,
    HOUR,
    time_block_index,
    truncate_to_day,
    elapsed,
)
from wardline.operators.expand import (
    count_duplicates,
    explode_range,
    restore_copies,
    split_by_day,
)
from wardline.operators.frames import union_by_name
from wardline.operators.measures import max_measure, sum_measure
from wardline.operators.neighbours import asof_join_nearest
from wardline.operators.running import with_running_aggregates
from wardline.plans.flatten import parse_medications
from wardline.plans.layers import Layers


def number_readings(readings: DataFrame) -> DataFrame:
    """Number each stay's readings from 1 by time and then value, adding the previous value and hours since it."""
    deduplicated = count_duplicates(readings, "stay_id", "charttime", "valuenum")
    running_aggregates = with_running_aggregates(
        deduplicated.withColumn("reading", F.struct("charttime", "valuenum")),
        keys=["stay_id"],
        order=["charttime", "valuenum"],
        block=time_block_index("charttime", DAY),
        measures={"earlier": sum_measure("copies"), "before": max_measure("reading")},
        inclusive=False,
    )
    exploded = explode_range(running_aggregates, "copy", F.lit(1), "copies")
    return exploded.withColumn(
        "previous", F.expr("IF(copy = 1, before, reading)")
    ).select(
        "stay_id",
        F.expr("coalesce(earlier, 0) + copy AS reading_no"),
        "charttime",
        "valuenum",
        F.col("previous.valuenum").alias("previous_value"),
        elapsed("previous.charttime", "charttime", HOUR).alias("hours_since_previous"),
    )


def creatinine_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each stay's creatinine results chronologically, adding the previous value and hours since it."""
    return number_readings(Layers.open(spark, data_dir).creatinine)


def with_nearest_urea(
    creatinine: DataFrame, vitals: DataFrame, tolerance: timedelta = 6 * HOUR
) -> DataFrame:
    """Join each creatinine result to the stay's nearest BUN within `tolerance` and compute their ratio.

    Ties are broken by earlier time, then by lower value. The ratio is null unless creatinine is positive.
    """
    deduplicated = count_duplicates(creatinine, "stay_id", "charttime", "valuenum")
    bun = (
        vitals.filter("vital_type = 'bun'")
        .groupBy("stay_id", "charttime")
        .agg(F.min("valuenum").alias("bun"))
    )
    joined = asof_join_nearest(
        deduplicated, bun, "stay_id", "charttime", "bun", tolerance
    )
    ratio = "IF(valuenum > 0, bun / valuenum, NULL) AS ratio"
    return restore_copies(joined).selectExpr(
        "stay_id", "charttime", "valuenum AS creatinine", "bun_time", "bun", ratio
    )


def bun_creatinine_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each creatinine result to the nearest blood urea nitrogen (BUN) within six hours and compute their ratio."""
    layers = Layers.open(spark, data_dir)
    return with_nearest_urea(layers.creatinine, layers.vital_values)


def compute_fluid_balance(medications: DataFrame, urine: DataFrame) -> DataFrame:
    """Compute intake, urine output, net balance and cumulative balance in mL, per stay and UTC day.

    Intake includes every dose measured in mL. Infusions are prorated across days by their duration in each day.
    """
    fluids = parse_medications(
        medications, "stay_id", "start_time", "end_time", "dose", "dose_unit"
    ).filter("stay_id != '' AND dose IS NOT NULL AND lower(dose_unit) = 'ml'")
    dose_fraction = F.coalesce(
        F.try_divide("hours", elapsed("start_time", "end_time", HOUR)), F.lit(1.0)
    )
    intakes = (
        split_by_day(fluids, "start_time", "end_time")
        .filter(dose_fraction > 0)
        .select("stay_id", "day", (F.col("dose") * dose_fraction).alias("intake"))
    )
    outputs = urine.filter("charttime IS NOT NULL").select(
        "stay_id", truncate_to_day("charttime").alias("day"), "urine_volume"
    )
    cumulative_window = Window.partitionBy("stay_id").orderBy("balance_day")
    return (
        union_by_name([intakes, outputs])
        .groupBy("stay_id", F.col("day").alias("balance_day"))
        .agg(
            F.expr("coalesce(sum(intake), 0) AS intake_ml"),
            F.expr("coalesce(sum(urine_volume), 0) AS urine_ml"),
        )
        .withColumn("balance_ml", F.expr("intake_ml - urine_ml"))
        .withColumn("running_balance_ml", F.sum("balance_ml").over(cumulative_window))
    )


def daily_fluid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fluid intake minus urine output per stay and day, prorating infusions across days."""
    layers = Layers.open(spark, data_dir)
    return compute_fluid_balance(layers.raw["medications"], layers.urine)
