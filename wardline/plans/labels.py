"""Evaluate the three KDIGO criteria for acute kidney injury (AKI) at every creatinine and urine reading.

* Absolute spike: creatinine is at least 0.3 mg/dL above the stay's 48-hour rolling minimum.
* Relative rise: creatinine is at least 1.5 times the stay's 7-day rolling minimum.
* Low urine output: less than 0.5 mL/kg/h over the last 6 hours, once the stay has lasted that long.

Windows are inclusive at both ends and include all readings with the same timestamp. Duplicate readings are
evaluated once, with their count in `copies`; they are expanded again only for the stored label table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.definitions import DEFAULT_DEFINITIONS, Definitions
from wardline.functions.columns import as_column
from wardline.functions.times import HOUR
from wardline.operators.expand import count_duplicates, restore_copies
from wardline.operators.frames import union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import min_measure, sum_measure
from wardline.operators.trailing import with_rolling_aggregates

CRITERIA = (
    "criteria_absolute_spike",
    "criteria_relative_rolling",
    "criteria_urine_output",
)
LABEL_COLUMNS = (
    "stay_id",
    "charttime",
    "current_scr",
    "baseline_creatinine",
    *CRITERIA,
    "is_aki",
)


def by_creatinine() -> Column:
    """Return whether either creatinine criterion is met; never null."""
    return F.expr("(criteria_absolute_spike OR criteria_relative_rolling) IS TRUE")


def by_urine() -> Column:
    """Return whether the urine criterion is met; never null."""
    return F.expr("criteria_urine_output IS TRUE")


def round_for_comparison(value: Column | str, decimals: int | None) -> Column:
    """Round a value for comparison with a threshold, or leave it unrounded if `decimals` is None."""
    return as_column(value) if decimals is None else F.round(value, decimals)


def urine_rate(volume_column: str, window: timedelta) -> Column:
    """Convert a window's urine volume to mL/kg/h. Returns null if `admission_weight` is null or zero."""
    return F.try_divide(volume_column, "admission_weight") / (window / HOUR)


def has_span_elapsed(duration: timedelta) -> Column:
    """Return whether `charttime` is at least `duration` after `intime`."""
    return F.col("charttime") >= F.col("intime") + duration


def build_creatinine_course(
    creatinine: DataFrame, definitions: Definitions = DEFAULT_DEFINITIONS
) -> DataFrame:
    """Evaluate both creatinine criteria, returning one row per distinct stay, timestamp and `current_scr`.

    `spike_floor` and `ratio_floor` are the rolling minimums over the two windows; `rise` and `ratio` compare the
    current value against them. The ratio and its criterion are null when `ratio_floor` is zero.
    """
    distinct_readings = count_duplicates(creatinine, "stay_id", "charttime", "valuenum")
    rolling_minimums = {
        "spike_floor": min_measure("valuenum", definitions.spike_span),
        "ratio_floor": min_measure("valuenum", definitions.ratio_span),
    }
    rise = F.expr("valuenum - spike_floor")
    ratio = F.try_divide("valuenum", "ratio_floor")
    criteria_columns = {
        "rise": rise,
        "ratio": ratio,
        "criteria_absolute_spike": round_for_comparison(rise, definitions.decimals)
        >= definitions.spike_threshold,
        "criteria_relative_rolling": round_for_comparison(ratio, definitions.decimals)
        >= definitions.ratio_threshold,
    }
    course = with_rolling_aggregates(
        distinct_readings, ["stay_id"], "charttime", rolling_minimums
    )
    return course.withColumns(criteria_columns).withColumnRenamed(
        "valuenum", "current_scr"
    )


def build_urine_course(
    urine: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
    extra_windows: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Aggregate urine readings by stay and timestamp, with the total `volume` and its rolling sum `span_volume`.

    `extra_windows` maps output column names to window durations for additional rolling sums.
    """
    volumes = urine.groupBy("stay_id", "charttime").agg(
        F.count("*").alias("copies"), F.sum("urine_volume").alias("volume")
    )
    windows = {"span_volume": definitions.urine_span, **(extra_windows or {})}
    return with_rolling_aggregates(
        volumes,
        ["stay_id"],
        "charttime",
        {name: sum_measure("volume", window) for name, window in windows.items()},
    )


def evaluate_urine_criterion(
    course: DataFrame, stays: DataFrame, definitions: Definitions = DEFAULT_DEFINITIONS
) -> DataFrame:
    """Left-join `stays` and compute `urine_rate` and the urine criterion from `span_volume`.

    If the weight is null or zero, the criterion is false during the stay's first window and null afterwards. It
    is also null for unmatched stays and for rows without a urine reading.
    """
    rate = urine_rate("span_volume", definitions.urine_span)
    is_low_output = (
        round_for_comparison(rate, definitions.decimals) < definitions.urine_threshold
    ) & has_span_elapsed(definitions.urine_span)
    criteria_columns = {
        "urine_rate": rate,
        "criteria_urine_output": F.when(F.isnotnull("span_volume"), is_low_output),
    }
    return adaptive_skew_join(course, stays, ["stay_id"], "left").withColumns(
        criteria_columns
    )


def evaluate_aki_criteria(
    creatinine: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
    extra_windows: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Union the creatinine and urine series, adding the criteria, `is_aki` and the columns of `stays`.

    This yields the same positive timestamps and criteria as the labels, but avoids joining the two series.
    """
    courses = union_by_name(
        [
            build_creatinine_course(creatinine, definitions),
            build_urine_course(urine, definitions, extra_windows),
        ]
    )
    return evaluate_urine_criterion(courses, stays, definitions).withColumn(
        "is_aki", by_creatinine() | by_urine()
    )


def counted_labels(
    creatinine: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Return the distinct labels with their duplicate count in `copies` and the columns of `stays`.

    Creatinine and urine readings are joined on stay and timestamp, so m and n matching readings count as m * n copies.
    """
    creatinine_course = build_creatinine_course(
        creatinine, definitions
    ).withColumnRenamed("copies", "results")
    urine_course = build_urine_course(urine, definitions).withColumnRenamed(
        "copies", "volumes"
    )
    joined_courses = creatinine_course.join(
        urine_course, ["stay_id", "charttime"], "full"
    )
    return evaluate_urine_criterion(joined_courses, stays, definitions).withColumns(
        {
            "is_aki": by_creatinine() | by_urine(),
            "copies": F.expr("coalesce(results, 1) * coalesce(volumes, 1)"),
        }
    )


def build_distinct_labels(
    creatinine: DataFrame,
    baselines: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Build the deduplicated label table, with each row's count in `copies`.

    The baseline is included with each creatinine result for reference; no criterion uses it.
    """
    stays_with_baselines = stays.join(baselines, "stay_id", "left")
    labels = counted_labels(
        creatinine, urine, stays_with_baselines, definitions
    ).withColumn(
        "baseline_creatinine",
        F.expr("IF(current_scr IS NULL, NULL, baseline_creatinine)"),
    )
    return labels.select(*LABEL_COLUMNS, "copies")


def build_kidney_injury_labels(
    creatinine: DataFrame,
    baselines: DataFrame,
    urine: DataFrame,
    stays: DataFrame,
    definitions: Definitions = DEFAULT_DEFINITIONS,
) -> DataFrame:
    """Build the label table by repeating each row of `build_distinct_labels` according to its `copies` count."""
    return restore_copies(
        build_distinct_labels(creatinine, baselines, urine, stays, definitions)
    )
