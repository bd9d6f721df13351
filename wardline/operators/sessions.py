"""Gap-based sessionization of timestamped events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.times import time_block_index
from wardline.operators.measures import Measure


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate events into one partial session (`first_time`, `last_time`, measures) per key and time block.

    Blocks are `gap` wide, so a key's events in one block always belong to the same session. Each key produces
    at most one row per block, regardless of its size. Rows with null timestamps are dropped.
    """
    return (
        events.filter(F.isnotnull(time_col))
        .groupBy(key, time_block_index(time_col, gap).alias("_block"))
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            *(
                measure.aggregate(measure.column).alias(name)
                for name, measure in measures.items()
            ),
        )
        .drop("_block")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    key: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart, and number each key's sessions from 1.

    Existing sessions are valid input, so new events can be merged incrementally without reprocessing old ones.
    """
    window = Window.partitionBy(key).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_opens", F.when(F.col("first_time") <= previous_end + gap, 0).otherwise(1)
        )
        .withColumn("session_no", F.sum("_opens").over(window).cast("int"))
        .groupBy(key, "session_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(
                measure.aggregate(name).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Return one row per session. An event more than `gap` after the previous one starts a new session."""
    return merge_partial_sessions(
        build_partial_sessions(events, key, time_col, gap, measures), key, gap, measures
    )
