"""Split a corpus into contiguous shards of equal byte size using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.frames import store, text_or_empty
from wardline.operators.frames import create_literal_df


def stored_size() -> Column:
    """Return the text's UTF-8 byte length plus one for the terminator. Null text is treated as empty."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based `shard` id and a `slot` column that numbers each shard's rows consecutively from 0.

    Rows are ordered by `group`, if given, and then by `doc_id`. Shard boundaries fall at equal byte intervals, and
    each row goes to the shard containing its midpoint, so no shard's size differs from the mean by more than the
    largest row. A boundary inside a group moves to the group's nearer edge if that preserves this bound;
    otherwise the group is split. `size` must be positive and defaults to `stored_size`.

    Each task processes at most one range partition. Only per-partition totals are collected to compute offsets.

    Null ids sort first. Rows with duplicate ids are ordered by size and get separate slots. Some shards may be
    empty if there are fewer rows than shards or a row is larger than a shard.
    """
    if num_shards < 1:
        raise ValueError("There must be one shard at least.")
    sized_df = docs.select(
        F.struct("*").alias("row"),
        F.struct((F.lit(0) if group is None else group).alias("value")).alias("group"),
        F.col("doc_id").alias("id"),
        (stored_size() if size is None else size).cast("long").alias("size"),
    )
    sort_cols = ["group", "id", "size"]
    # Range boundaries are resampled on every execution, so materialise the partitions before aggregating them.
    partitioned_df = store(
        sized_df.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_stats = (
        partitioned_df.groupBy("range")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .collect()
    )

    offsets, total_bytes, total_rows = [], 0, 0
    for partition_id, partition_bytes, partition_rows, _ in sorted(partition_stats):
        offsets.append(
            {
                "range": partition_id,
                "bytes_before": total_bytes,
                "rows_before": total_rows,
            }
        )
        total_bytes, total_rows = (
            total_bytes + partition_bytes,
            total_rows + partition_rows,
        )
    offsets_df = F.broadcast(
        create_literal_df(
            docs.sparkSession, offsets, "range int, bytes_before long, rows_before long"
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    positions_df = partitioned_df.join(offsets_df, "range").select(
        "row",
        "group",
        "size",
        (
            F.col("bytes_before") + F.sum("size").over(running_window) - F.col("size")
        ).alias("start"),
        (F.col("rows_before") + F.row_number().over(running_window) - 1).alias("place"),
    )

    def get_midpoint_shard(start: str, end: str) -> Column:
        return F.expr(
            f"int(cast({start} + {end} AS decimal(25)) * {num_shards} div {2 * max(total_bytes, 1)})"
        )

    sharded_df = positions_df.withColumn(
        "shard", get_midpoint_shard("start", "start + size")
    )
    if group is not None and partition_stats:
        group_bounds_df = sharded_df.groupBy("group").agg(
            F.min("start").alias("opens"),
            F.max(F.col("start") + F.col("size")).alias("closes"),
            (F.min("shard") < F.max("shard")).alias("is_cut"),
        )
        target_bytes = total_bytes / num_shards
        tolerance = max(row[3] for row in partition_stats) / 2
        split_groups_df = group_bounds_df.filter("is_cut").withColumn(
            "home", get_midpoint_shard("opens", "closes")
        )
        overflow = F.greatest(
            F.col("home") * target_bytes - F.col("opens"),
            F.col("closes") - (F.col("home") + 1) * target_bytes,
        )
        # Safe to broadcast: each boundary splits at most one group, so there are fewer overrides than shards.
        overrides_df = F.broadcast(
            store(split_groups_df.filter(overflow <= tolerance).select("group", "home"))
        )
        sharded_df = sharded_df.join(overrides_df, "group", "left").withColumn(
            "shard", F.coalesce("home", "shard")
        )

    shard_starts_df = F.broadcast(
        store(sharded_df.groupBy("shard").agg(F.min("place").alias("first")))
    )
    slot = F.col("place") - F.col("first")
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        sharded_df.join(shard_starts_df, "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group: Column | None = None
) -> None:
    """Write the output of `assign_shards` to a new Parquet table, partitioned by `shard` and sorted by `slot`."""
    sharded_df = assign_shards(docs, num_shards, group=group)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
