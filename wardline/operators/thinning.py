"""Greedy event throttling: select each key's first event, then repeatedly the first event after a cooldown.

Each selection depends on the previous one, so this cannot be expressed as a window function. Every event is a
step `(at, resume)`: if `at` is selected, the next selection is the first step at or after `resume`. Keys within
the size limit are scanned sequentially in a single array aggregation.

Larger keys are reduced recursively until they fit. Time is split into segments, initially one cooldown wide, so
a scan selects at most one step per segment. Adjacent segments are then merged in pairs. Each step in the first
segment absorbs its successor in the second. Only the earliest step of the second segment is kept, since a scan
that skips the first segment cannot reach any other. This gives the same problem with half as many steps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.times import MICROSECOND, time_block_index, block_start
from wardline.operators.expand import count_duplicates
from wardline.operators.frames import union_by_name
from wardline.operators.joins import salted_join
from wardline.sources.scratch import materialize

MAX_STEPS_PER_WALK = 200_000

_WALK_SQL = """
    aggregate(
        sort_array(collect_list(struct(at, resume))),
        named_struct('picks', CAST(array() AS array<bigint>), 'resume', 0L),
        (walk, step) -> IF(
            step.at >= walk.resume,
            named_struct('picks', array_append(walk.picks, step.at), 'resume', step.resume),
            walk),
        walk -> walk.picks)
"""


def throttle_events(
    events: DataFrame,
    key: str,
    time_col: str,
    cooldown: timedelta,
    max_steps: int = MAX_STEPS_PER_WALK,
) -> DataFrame:
    """Return the selected (key, timestamp) rows, numbered from 1 within each key as `pick_no`.

    An event exactly `cooldown` after a selected event is also selected. `events` must have one row per non-null
    key and timestamp, and is read several times.
    """
    cooldown_micros = cooldown // MICROSECOND
    time_micros = time_block_index(time_col, MICROSECOND)
    selected_steps = _select_steps(
        events.select(key, time_micros, time_micros + cooldown_micros).toDF(
            "key", "at", "resume"
        ),
        cooldown_micros,
        max_steps,
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return selected_steps.select(
        "key", block_start("at", MICROSECOND), row_number
    ).toDF(key, time_col, "pick_no")


def _select_steps(steps: DataFrame, segment_width: int, max_steps: int) -> DataFrame:
    """Return (key, at) for the selected steps, assuming at most one is selected per key and segment."""
    hot_keys = materialize(
        count_duplicates(steps, "key").filter(F.col("copies") > max_steps)
    )
    if hot_keys.isEmpty():
        return _walk_steps(steps)

    merged_steps = materialize(
        _merge_segment_pairs(
            salted_join(steps, hot_keys, ["key"], spread_by="at", how="left_semi"),
            segment_width,
        )
    )
    selected_steps = merged_steps.join(
        _select_steps(merged_steps, 2 * segment_width, max_steps),
        ["key", "at"],
        "left_semi",
    )
    expanded_steps = selected_steps.selectExpr(
        "key", "explode(array_compact(array(at, absorbed))) AS at"
    )
    return union_by_name(
        [
            _walk_steps(
                salted_join(steps, hot_keys, ["key"], spread_by="at", how="left_anti")
            ),
            expanded_steps,
        ]
    )


def _walk_steps(steps: DataFrame) -> DataFrame:
    return (
        steps.groupBy("key")
        .agg(F.expr(_WALK_SQL).alias("picks"))
        .select("key", F.explode("picks").alias("at"))
    )


def _merge_segment_pairs(steps: DataFrame, segment_width: int) -> DataFrame:
    """Merge adjacent segments. Each step in the first sorts by `resume`, just before its successor in the second."""
    pair_window = Window.partitionBy("key", F.expr(f"at div {2 * segment_width}"))
    descending_window = pair_window.orderBy(F.expr("IF(in_second, at, resume)").desc())
    second_segment_step = F.expr("IF(in_second, struct(at, resume), NULL)")
    return (
        steps.withColumn(
            "in_second", F.expr(f"at % {2 * segment_width} >= {segment_width}")
        )
        .withColumn("earliest", F.min(second_segment_step).over(pair_window))
        .withColumn(
            "following",
            F.when(
                ~F.col("in_second"), F.min(second_segment_step).over(descending_window)
            ),
        )
        .filter("NOT in_second OR at = earliest.at")
        .selectExpr(
            "key",
            "at",
            "coalesce(following.resume, resume) AS resume",
            "following.at AS absorbed",
        )
    )
