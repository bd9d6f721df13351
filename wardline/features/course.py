"""Point-in-time model features for a stay's clinical course. Data charted after each time point is never used.

Time is bucketed into six-hour steps: step `n` ends `6n` hours after admission, and step 0 ends at admission.
Readings are pre-aggregated to one row per stay and step, and windows are partitioned by stay and block of steps.
This prevents densely charted or very long stays from causing task skew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.definitions import PLAUSIBLE_RANGES
from wardline.features.admission import union_measurements
from wardline.functions.columns import any_of
from wardline.functions.times import (
    DAY,
    HOUR,
    interval_literal,
    count_started_intervals,
    count_full_intervals,
)
from wardline.operators.frames import union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.plans.derive import build_vitals_without_fanout
from wardline.plans.layers import Layers
from wardline.sources.scratch import materialize

STEP = 6 * HOUR
LOOKBACK = 7 * DAY
STEPS_PER_BLOCK = 4096

_LOOKBACK_START = f"intime - {interval_literal(LOOKBACK)}"
_STAY_HOURS = f"greatest(step, 1) * {STEP // HOUR}"
_BEDSIDE_KINDS = ("heart_rate", "map", "urine")
_BEDSIDE_WINDOW_HOURS = (6, 12, 24)
_PLAUSIBLE_WEIGHT = (
    "IF(admission_weight BETWEEN {} AND {}, admission_weight, NULL)".format(
        *PLAUSIBLE_RANGES["weight"]
    )
)

# Model features as SQL expressions. Each is near 0 for a typical patient, and missing values are imputed as 0.
PATIENT_FEATURES = {
    "age": "IF(age BETWEEN 0 AND 120, (age - 60) / 10, NULL)",
    "male": "int(upper(trim(gender)) = 'M') - 0.5",
    "weight": f"ln({_PLAUSIBLE_WEIGHT} / 80)",
    "no_weight": f"int({_PLAUSIBLE_WEIGHT} IS NULL)",
}
BEDSIDE_FEATURES = {
    **{
        f"heart_rate_{hours}h": f"(heart_rate_mean_{hours}h - 85) / 15"
        for hours in _BEDSIDE_WINDOW_HOURS
    },
    **{
        f"pressure_{hours}h": f"(map_mean_{hours}h - 80) / 12"
        for hours in _BEDSIDE_WINDOW_HOURS
    },
    **{
        f"urine_rate_{hours}h": f"ln(0.1 + urine_sum_{hours}h / nvl({_PLAUSIBLE_WEIGHT}, 80) / least({hours}, {_STAY_HOURS}))"
        for hours in _BEDSIDE_WINDOW_HOURS
    },
    "heart_rate_trend": "(heart_rate_mean_6h - heart_rate_mean_24h) / 5",
    "pressure_trend": "(map_mean_6h - map_mean_24h) / 5",
    "urine_trend": "ln((10 + urine_mean_6h) / (10 + urine_mean_24h))",
    "no_urine": "int(urine_sum_12h IS NULL)",
    "time_in_stay": f"ln({_STAY_HOURS} / 24)",
}
LAB_FEATURES = {
    "creatinine": "ln(creatinine_last)",
    "creatinine_rise": "least(coalesce(creatinine_last - creatinine_min_48h, 0), 1)",
    "creatinine_ratio": "ln(creatinine_last / creatinine_min_7d)",
    "no_creatinine": "int(creatinine_min_48h IS NULL)",
    "urea_ratio": "ln(bun_last / creatinine_last / 15)",
}


def completed_steps(time_col: str) -> Column:
    """Return the index of the stay's last completed step as of `time_col`. It is negative before admission."""
    return count_full_intervals(_LOOKBACK_START, time_col, STEP) - LOOKBACK // STEP


def with_course_features(time_points: DataFrame, layers: Layers) -> DataFrame:
    """Add the input columns for `BEDSIDE_FEATURES` and `LAB_FEATURES` to each (stay_id, step) row.

    `time_points` must also include the stay's `intime`. The result is materialized because model fitting
    reads it many times.
    """
    keys = ["stay_id", "step"]
    time_points = materialize(time_points)
    step_aggregates = (
        union_by_name(
            [
                _get_plausible_readings_by_step(layers, time_points),
                time_points.select(*keys),
            ]
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum(value) FILTER (WHERE kind = '{kind}') AS {kind}_sum")
                for kind in _BEDSIDE_KINDS
            ),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
                for kind in _BEDSIDE_KINDS
            ),
            F.expr("min(value) FILTER (WHERE kind = 'creatinine') AS creatinine_min"),
            F.expr("avg(value) FILTER (WHERE kind = 'creatinine') AS creatinine"),
            F.expr("avg(value) FILTER (WHERE kind = 'bun') AS bun"),
        )
    )

    window_exprs = {
        "creatinine_last": _trailing_window_sql("last(creatinine, true)", LOOKBACK),
        "creatinine_min_48h": _trailing_window_sql("min(creatinine_min)", 48 * HOUR),
        "creatinine_min_7d": _trailing_window_sql("min(creatinine_min)", LOOKBACK),
        "creatinine_mean_7d": _trailing_window_sql("avg(creatinine)", LOOKBACK),
        "bun_last": _trailing_window_sql("last(bun, true)", LOOKBACK),
    }
    for kind in _BEDSIDE_KINDS:
        for hours in _BEDSIDE_WINDOW_HOURS:
            sum_sql, count_sql = (
                _trailing_window_sql(f"sum({kind}_{stat})", hours * HOUR)
                for stat in ("sum", "count")
            )
            window_exprs |= {
                f"{kind}_sum_{hours}h": sum_sql,
                f"{kind}_mean_{hours}h": f"try_divide({sum_sql}, {count_sql})",
            }
    # Replicate steps near the end of a block into the next block so its first steps have their full lookback.
    home_block, next_block = (
        f"(step + {offset}) div {STEPS_PER_BLOCK}" for offset in (0, LOOKBACK // STEP)
    )
    features = (
        step_aggregates.withColumn(
            "_block", F.expr(f"explode(sequence({home_block}, {next_block}))")
        )
        .selectExpr(
            *keys, "_block", *(f"{sql} AS {name}" for name, sql in window_exprs.items())
        )
        .filter(f"_block = {home_block}")
    )
    return materialize(time_points.join(features.drop("_block"), keys, "left"))


def _trailing_window_sql(agg_sql: str, duration: timedelta) -> str:
    return f"{agg_sql} OVER (PARTITION BY stay_id, _block ORDER BY step RANGE {duration // STEP - 1} PRECEDING)"


def _get_plausible_readings_by_step(
    layers: Layers, time_points: DataFrame
) -> DataFrame:
    """Return plausible readings up to each stay's last time point, with the `step` in which they were taken."""
    # The stored vitals duplicate a reading if the patient is readmitted within a week, which would leak future data.
    vitals = build_vitals_without_fanout(
        layers.chart_and_labs, layers.periods, layers.definitions
    )
    range_checks = (
        f"kind = '{kind}' AND value BETWEEN {low}D AND {high}D"
        for kind, (low, high) in PLAUSIBLE_RANGES.items()
    )
    readings = union_measurements(vitals, layers.creatinine, layers.urine).filter(
        any_of(range_checks)
    )
    stays = time_points.groupBy("stay_id", "intime").agg(
        F.max("step").alias("last_step")
    )
    return (
        adaptive_skew_join(readings, stays, ["stay_id"])
        .withColumn(
            "step",
            count_started_intervals(_LOOKBACK_START, "charttime", STEP)
            - LOOKBACK // STEP,
        )
        .filter(f"charttime >= {_LOOKBACK_START} AND step <= last_step")
    )
