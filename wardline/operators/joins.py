"""Skew-aware joins that distribute hot keys across tasks and base broadcast decisions on actual data size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import as_column
from wardline.functions.times import time_block_index

# Number of hash slots used to count keys. Bounds the number of rows collected to the driver.
KEY_SLOTS = 2**14
MAX_SALTS = 256
MIN_ROWS_PER_SALT = 10_000
MAX_BROADCAST_BYTES = 16 * 2**20
BIN_WIDTH = timedelta(days=2)
# Bin indices wrap modulo this value, which caps the rows per interval, even for one that ends in the year 9999.
BIN_CYCLE = 512


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can split any skewed partition.

    Spark does not split partitions when an aggregation before or after the join relies on the same
    partitioning. Adding the key hash as an extra join key gives each side a dedicated exchange.
    """
    left, right = (
        side.withColumn("_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*join_keys, "_hash"], how).drop("_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, salting any hot keys.

    Salting is skipped if Spark will broadcast the lookup table. Otherwise the keys of `df` are counted first, so
    prefer `adaptive_skew_join` if `df` is expensive to compute. Only lookup rows for hot keys are replicated.

    `spread_by` names a column of `df` that varies within a key. The salt is derived from its hash, which keeps
    partitioning deterministic across task retries.
    """
    slot = F.pmod(F.xxhash64(*join_keys), F.lit(KEY_SLOTS))
    salts_by_slot = (
        {}
        if _estimate_size_bytes(lookup_df) <= _get_broadcast_threshold(lookup_df)
        else _compute_salts_by_slot(df, slot)
    )
    if not salts_by_slot:
        return adaptive_skew_join(df, lookup_df, join_keys, how)
    num_salts = F.coalesce(
        F.map_from_arrays(
            F.lit(list(salts_by_slot)), F.lit(list(salts_by_slot.values()))
        )[slot.cast("int")],
        F.lit(1),
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join to a lookup table, using a broadcast if its measured size fits `max_bytes` and salting otherwise."""
    size_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= max_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys))
    return salted_join(df, lookup_df, join_keys, spread_by, how="inner")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    join_key: str,
    time_col: str,
    start: Column | str,
    end: Column | str,
    how: str = "inner",
    bin_width: timedelta = BIN_WIDTH,
) -> DataFrame:
    """Join each point to the intervals with the same key that contain it, with inclusive bounds.

    Each interval is replicated to every time bin it overlaps, while each point belongs to a single bin. Every
    match is therefore found once, and points are compared only with nearby intervals. Null keys, timestamps or
    bounds never match, nor do inverted intervals. `how` is 'inner', 'left', 'left_semi' or 'left_anti'. The two
    sides must not share any column name other than the join key.
    """
    first_bin = time_block_index("_start", bin_width)
    last_bin = F.least(time_block_index("_end", bin_width), first_bin + (BIN_CYCLE - 1))
    binned_intervals = (
        intervals.withColumns({"_start": as_column(start), "_end": as_column(end)})
        .withColumnRenamed(join_key, "_key")
        .filter("_start <= _end")
        .withColumn("_listed_bin", F.explode(F.sequence(first_bin, last_bin)))
    )
    join_condition = F.expr(
        f"{join_key} = _key AND _bin % {BIN_CYCLE} = _listed_bin % {BIN_CYCLE} AND _start <= {time_col} AND {time_col} <= _end"
    )
    joined_df = points.withColumn("_bin", time_block_index(time_col, bin_width)).join(
        _prevent_oversized_broadcast(binned_intervals), join_condition, how
    )
    return joined_df.drop("_key", "_bin", "_listed_bin", "_start", "_end")


def _compute_salts_by_slot(df: DataFrame, slot: Column) -> dict[int, int]:
    """Return the number of salts needed for each hash slot that exceeds the target row count per task."""
    counts = dict(df.groupBy(slot).count().collect())
    num_tasks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    rows_per_task = max(sum(counts.values()) / num_tasks, MIN_ROWS_PER_SALT)
    return {
        slot_id: math.ceil(count / rows_per_task)
        for slot_id, count in counts.items()
        if count > rows_per_task
    }


def _prevent_oversized_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if an exploded DataFrame has too many rows to broadcast.

    Spark estimates its size from the input to the explode. Rows are counted only if that estimate is small
    enough for a broadcast, with a margin for column pruning.
    """
    threshold = _get_broadcast_threshold(exploded_df)
    if _estimate_size_bytes(exploded_df) > len(exploded_df.columns) * threshold:
        return exploded_df
    max_rows = threshold // exploded_df._jdf.schema().defaultSize()
    return exploded_df if exploded_df.count() <= max_rows else exploded_df.hint("merge")


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
