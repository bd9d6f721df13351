"""Running (cumulative) aggregates that distribute each key across multiple tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.times import time_block_index
from wardline.operators.frames import union_by_name
from wardline.operators.joins import adaptive_skew_join
from wardline.operators.measures import Measure
from wardline.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    measures: Mapping[str, Measure],
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per measure, aggregated over the key's preceding rows and, if `inclusive`, the current row.

    `order` must be unique within a key, and `block` must be non-decreasing in that order. Rows are sorted only
    within a key and block. The per-key window processes one summary row per block and gives each block an offset
    row with the aggregate of all preceding blocks. `df` is read twice, so pass a materialized table or the
    output of an aggregation, whose shuffle Spark reuses.
    """
    blocked_df = df.withColumns(
        {"_block": block, **{name: F.col(m.column) for name, m in measures.items()}}
    )

    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(m.aggregate(name).alias(name) for name, m in measures.items()))
        .withColumns(
            {
                name: m.aggregate(name).over(preceding_blocks_window)
                for name, m in measures.items()
            }
        )
        .withColumn("_opening", F.lit(True))
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        union_by_name([blocked_df, block_offsets])
        .withColumns(
            {
                name: m.aggregate(name).over(running_window)
                for name, m in measures.items()
            }
        )
        .filter("_opening IS NULL")
        .drop("_opening", "_block")
    )


def with_asof_aggregates(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, Measure],
    block: timedelta = timedelta(days=7),
) -> DataFrame:
    """Add measures to each probe, aggregated over all events with the same key at or before its timestamp.

    Both DataFrames must have the `key` and `time_col` columns. They are unioned into one timeline, so cost scales
    with the sum of their sizes rather than the product. Measures are null if no events match, which is always
    the case for a null key or timestamp.
    """
    timeline = (
        union_by_name(
            [events, probes.select(key, time_col, F.lit(True).alias("_asked"))]
        )
        .dropna(subset=[key, time_col])
        .groupBy(key, time_col)
        .agg(
            F.max("_asked").alias("_asked"),
            *(m.aggregate(m.column).alias(name) for name, m in measures.items()),
        )
    )
    running_measures = {name: replace(m, column=name) for name, m in measures.items()}
    running_df = with_running_aggregates(
        materialize(timeline),
        [key],
        [time_col],
        time_block_index(time_col, block),
        running_measures,
    )
    return adaptive_skew_join(
        probes, running_df.filter("_asked").drop("_asked"), [key, time_col], "left"
    )
