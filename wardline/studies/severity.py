"""KDIGO severity stages 0 to 3, daily stage transitions and outcomes by stage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.columns import is_non_empty, is_true
from wardline.functions.times import (
    DAY,
    HOUR,
    time_block_index,
    elapsed,
    count_full_intervals,
)
from wardline.operators.joins import salted_join
from wardline.operators.ranks import compute_exact_median
from wardline.plans.flatten import parse_patients
from wardline.plans.labels import has_span_elapsed, evaluate_aki_criteria, urine_rate
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize
from wardline.studies.onset import IN_STAY

FOLLOW_UP = timedelta(days=30)

_LONG_SPANS = {"12h": 12 * HOUR, "24h": 24 * HOUR}

# KDIGO staging thresholds: creatinine in mg/dL or as a multiple of its 7-day minimum, and urine in mL/kg/h.
_CREATININE_STAGE_SQL = """CASE
    WHEN ratio >= 3 OR (current_scr >= 4 AND is_aki) THEN 3
    WHEN ratio >= 2 THEN 2
    WHEN current_scr IS NOT NULL THEN int(is_aki)
END"""
_URINE_STAGE_SQL = """CASE
    WHEN rate_24h < 0.3D OR rate_12h <= 0 THEN 3
    WHEN rate_12h < 0.5D THEN 2
    WHEN urine_rate IS NOT NULL THEN int(is_aki)
END"""


def assign_aki_stages(
    creatinine: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return each distinct in-stay reading with its `creatinine_stage` or `urine_stage`, coalesced into `stage`.

    A urine rate applies only once its full window has elapsed since admission. Without a valid weight,
    `urine_stage` is null and `stage` is 0.
    """
    volume_spans = {f"volume_{name}": span for name, span in _LONG_SPANS.items()}
    rate_cols = {
        f"rate_{name}": F.when(
            has_span_elapsed(span), urine_rate(f"volume_{name}", span)
        )
        for name, span in _LONG_SPANS.items()
    }
    return (
        evaluate_aki_criteria(creatinine, urine, stays, definitions, volume_spans)
        .filter(IN_STAY)
        .withColumns(rate_cols)
        .withColumns(
            {
                "creatinine_stage": F.expr(_CREATININE_STAGE_SQL),
                "urine_stage": F.expr(_URINE_STAGE_SQL),
            }
        )
        .withColumn("stage", F.expr("coalesce(creatinine_stage, urine_stage, 0)"))
    )


def _assign_stages_from_layers(layers: Layers) -> DataFrame:
    return assign_aki_stages(
        layers.creatinine, layers.urine, layers.weighed_stays, layers.definitions
    )


def kdigo_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the creatinine, urine and overall KDIGO stage (0 to 3) at every reading time of a stay."""
    max_stages = (
        F.max(name).alias(name) for name in ("creatinine_stage", "urine_stage", "stage")
    )
    return (
        _assign_stages_from_layers(Layers.open(spark, data_dir))
        .groupBy("stay_id", "charttime")
        .agg(*max_stages)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions in the daily maximum stage between consecutive days of a stay.

    Days are counted from admission, and transitions never span a day without readings. `share` is the
    fraction of all transitions from the same stage.
    """
    daily_stages = (
        _assign_stages_from_layers(Layers.open(spark, data_dir))
        .groupBy(
            "stay_id", count_full_intervals("intime", "charttime", DAY).alias("day")
        )
        .agg(F.max("stage").alias("from_stage"))
    )
    next_day_window = Window.partitionBy("stay_id").orderBy("day").rangeBetween(1, 1)
    return (
        daily_stages.withColumn("to_stage", F.max("from_stage").over(next_day_window))
        .filter("to_stage IS NOT NULL")
        .groupBy("from_stage", "to_stage")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("stay_id").alias("stays"),
        )
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_stage")),
        )
    )


def with_readmission(
    stays: DataFrame, periods: DataFrame, follow_up: timedelta = FOLLOW_UP
) -> DataFrame:
    """Add `readmitted`: whether the same patient has an admission in (`outtime`, `outtime` + `follow_up`].

    Time is bucketed into blocks of length `follow_up`, so the interval covers the end of one block and the
    start of the next. Only the patient's last admission in that block and first in the next are needed,
    which avoids a self-join of stays.
    """
    block = time_block_index("intime", follow_up)
    admissions = (
        periods.filter(is_non_empty("patient_id"))
        .select(
            "patient_id",
            "intime",
            F.posexplode(F.array(block, block - 1)).alias("ahead", "block"),
        )
        .groupBy("patient_id", "block")
        .agg(
            F.expr("max(intime) FILTER (WHERE ahead = 0) AS last_in_block"),
            F.expr("min(intime) FILTER (WHERE ahead = 1) AS first_in_next"),
        )
    )
    outtime = F.col("outtime")
    is_readmitted = (F.col("last_in_block") > outtime) | (
        F.col("first_in_next") <= outtime + follow_up
    )
    return salted_join(
        stays.withColumn("block", time_block_index("outtime", follow_up)),
        admissions,
        ["patient_id", "block"],
        "stay_id",
    ).select(*stays.columns, is_true(is_readmitted).alias("readmitted"))


def outcomes_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay, mortality and readmission by each stay's maximum AKI stage.

    Deaths are counted up to 30 days after admission, and readmissions up to 30 days after discharge.
    """
    layers = Layers.open(spark, data_dir)
    stays = materialize(
        _assign_stages_from_layers(layers)
        .groupBy("stay_id", "patient_id", "intime", "outtime")
        .agg(F.max("stage").alias("worst_stage"))
        .withColumn("hours", elapsed("intime", "outtime", HOUR))
    )
    patients = parse_patients(layers.raw["patients"])
    died_in_follow_up = F.col("death_time").between(
        F.col("intime"), F.col("intime") + FOLLOW_UP
    )
    counts = (
        salted_join(
            with_readmission(stays, layers.periods),
            patients,
            ["patient_id"],
            spread_by="stay_id",
        )
        .groupBy("worst_stage")
        .agg(
            F.count("*").alias("stays"),
            F.count_if(died_in_follow_up).alias("deaths_30d"),
            F.count_if("readmitted").alias("readmissions_30d"),
        )
    )
    medians = compute_exact_median(stays, ["worst_stage"], "hours", "median_stay_hours")
    columns = [
        "worst_stage",
        "stays",
        "median_stay_hours",
        "deaths_30d",
        "readmissions_30d",
    ]
    return counts.join(medians, "worst_stage").select(*columns)
