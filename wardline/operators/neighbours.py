"""As-of joins that find the previous, next or nearest reading within a tolerance, without generating row pairs.

Probe rows and readings are unioned and sorted within each key and time block. Readings near a block boundary
are replicated to the adjacent block, so each block can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.times import (
    DAY,
    ZERO_DURATION,
    time_block_index,
    overlapping_blocks,
)
from wardline.operators.frames import union_by_name


def _choose_block_width(tolerance: timedelta) -> timedelta:
    """Return a block width large enough that at most half of the readings are replicated in each direction."""
    return max(DAY, 2 * tolerance)


def _replicate_to_blocks(
    readings: DataFrame,
    time_col: str,
    block_width: timedelta,
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Replicate each reading to every `_block` that overlaps [time - `before`, time + `after`]."""
    return readings.withColumn(
        "_block", F.explode(overlapping_blocks(time_col, block_width, before, after))
    )


def _union_probes_and_readings(
    probes: DataFrame,
    readings: DataFrame,
    time_col: str,
    look_back: timedelta,
    look_ahead: timedelta,
) -> DataFrame:
    block_width = _choose_block_width(max(look_back, look_ahead))
    flagged_probes = probes.withColumns(
        {"_block": time_block_index(time_col, block_width), "_probe": F.lit(True)}
    )
    return union_by_name(
        [
            flagged_probes,
            _replicate_to_blocks(
                readings, time_col, block_width, before=look_ahead, after=look_back
            ),
        ]
    )


def _last_non_null_reading(
    key: str, time_col: str, value_col: str, sort_order: Column
) -> Column:
    """Return the last non-null (time, value) reading in `sort_order`. On ties, readings sort before probes."""
    window = (
        Window.partitionBy(key, "_block")
        .orderBy(sort_order, "_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reading = F.when(
        F.isnotnull(value_col),
        F.struct(F.col(time_col).alias("time"), F.col(value_col).alias("value")),
    )
    return F.last(reading, ignorenulls=True).over(window)


def _columns_within_tolerance(
    reading: Column, time_col: str, value_col: str, tolerance: timedelta
) -> list[Column]:
    matched_reading = F.when(
        F.abs(F.col(time_col) - reading["time"]) <= tolerance, reading
    )
    return [
        matched_reading["value"].alias(value_col),
        matched_reading["time"].alias(f"{value_col}_time"),
    ]


def latest_within(
    probes: DataFrame,
    readings: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Add the latest non-null reading of each value column at or before each probe, within `tolerance`.

    `readings` must have one row per key and timestamp. The added columns are `<value_col>` and `<value_col>_time`.
    """
    filled_df = _union_probes_and_readings(
        probes, readings, time_col, tolerance, ZERO_DURATION
    ).withColumns(
        {
            value_col: _last_non_null_reading(key, time_col, value_col, F.asc(time_col))
            for value_col in value_cols
        }
    )
    output_cols = [
        column
        for value_col in value_cols
        for column in _columns_within_tolerance(
            F.col(value_col), time_col, value_col, tolerance
        )
    ]
    return filled_df.filter("_probe").select(*probes.columns, *output_cols)


def asof_join_nearest(
    probes: DataFrame,
    readings: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the nearest reading within `tolerance` before or after each probe, preferring the earlier one on ties.

    `readings` must have one row per key and timestamp. The added columns are `<value_col>` and `<value_col>_time`.
    """
    filled_df = _union_probes_and_readings(
        probes, readings, time_col, tolerance, tolerance
    ).withColumns(
        {
            "_before": _last_non_null_reading(
                key, time_col, value_col, F.asc(time_col)
            ),
            "_after": _last_non_null_reading(
                key, time_col, value_col, F.desc(time_col)
            ),
        }
    )
    nearest = F.expr(
        f"IF(_before IS NULL OR _after.time - {time_col} < {time_col} - _before.time, _after, _before)"
    )
    return filled_df.filter("_probe").select(
        *probes.columns,
        *_columns_within_tolerance(nearest, time_col, value_col, tolerance),
    )


def next_within(
    readings: DataFrame, key: str, time_col: str, value_col: str, tolerance: timedelta
) -> DataFrame:
    """Add `next_time` and `next_value` from the key's next reading, or null if there is none within `tolerance`.

    `readings` must have one row per key and timestamp, and no null timestamps.
    """
    block_width = _choose_block_width(tolerance)
    window = Window.partitionBy(key, "_block").orderBy(time_col)
    next_time = F.lead(time_col).over(window)
    next_value = F.lead(value_col).over(window)
    within_tolerance = next_time <= F.col(time_col) + tolerance
    return (
        _replicate_to_blocks(
            readings, time_col, block_width, before=tolerance, after=ZERO_DURATION
        )
        .withColumns(
            {
                "next_time": F.when(within_tolerance, next_time),
                "next_value": F.when(within_tolerance, next_value),
            }
        )
        .filter(F.col("_block") == time_block_index(time_col, block_width))
        .drop("_block")
    )
