"""Tests for query plan shape and partition balance under data skew."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.records import at, encounter
from wardline.features.vitals import hourly_vitals_grid
from wardline.functions.times import DAY, HOUR, time_block_index
from wardline.operators.expand import (
    CHUNK_ROWS,
    restore_duplicates_in_parts,
    restore_copies,
)
from wardline.operators.joins import salted_join, interval_join
from wardline.operators.measures import min_measure, sum_measure
from wardline.operators.neighbours import latest_within, next_within
from wardline.operators.running import with_running_aggregates
from wardline.operators.trailing import with_rolling_aggregates
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.sources.files import SharedPath
from wardline.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_all,
    scratch_scope,
)

HOT_KEY_ROWS = 300_000


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def hot(spark, configure):
    """Return per-minute readings skewed to one hot key, with auto-broadcast and partition coalescing disabled."""
    configure(
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=64,
        adaptive_coalescePartitions_enabled=False,
    )
    time_expr = "TIMESTAMP_NTZ '2150-01-01' + id * INTERVAL 1 MINUTE AS time"
    return spark.range(HOT_KEY_ROWS).selectExpr(
        "IF(id > 0, 'hot', 'cold') AS key", time_expr, "double(id % 7) AS value"
    )


def periods(df: DataFrame) -> DataFrame:
    return df.groupBy("key").agg(
        F.min("time").alias("opens"), F.max("time").alias("closes")
    )


SKEW_RESISTANT_OPERATORS = {
    "trailing": lambda df: with_rolling_aggregates(
        df,
        ["key"],
        "time",
        {"a": min_measure("value", 7 * DAY), "b": sum_measure("value", 2 * DAY)},
    ),
    "running": lambda df: with_running_aggregates(
        df,
        ["key"],
        ["time"],
        time_block_index("time", DAY),
        {"a": sum_measure("value")},
    ),
    "latest_within": lambda df: latest_within(
        df.drop("value"), df, "key", "time", ["value"], DAY
    ),
    "next_within": lambda df: next_within(df, "key", "time", "value", HOUR),
    "attach": lambda df: salted_join(df, periods(df), ["key"], "time"),
    "interval_join": lambda df: interval_join(
        df, periods(df), "key", "time", "opens", "closes"
    ),
    "restore_copies": lambda df: restore_copies(
        df.groupBy("key").agg(F.count("*").alias("copies"))
    ),
}


@pytest.mark.parametrize("operator", SKEW_RESISTANT_OPERATORS)
def test_hot_key_is_distributed_across_partitions(hot, operator):
    result_df = SKEW_RESISTANT_OPERATORS[operator](hot)
    partition_stats = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*result_df.columns)))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == HOT_KEY_ROWS
    assert max(row[1] for row in partition_stats) < 0.27 * HOT_KEY_ROWS


def test_aqe_skew_join_splits_duplicates_that_salting_cannot_distribute(hot, configure):
    configure(
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_advisoryPartitionSizeInBytes="1k",
    )
    duplicates_df = hot.withColumn("time", F.expr("IF(key = 'hot', NULL, time)"))
    summary_df = (
        salted_join(duplicates_df, periods(hot), ["key"], "time")
        .groupBy("key")
        .agg(F.count("opens"), F.sum("value"))
    )
    summary_df.collect()
    assert "skew=true" in get_query_plan(summary_df)


@pytest.mark.parametrize(
    ("closes", "broadcast"), [("2150-01-03", True), ("9999-12-31", False)]
)
def test_intervals_are_broadcast_only_if_small_after_binning(spark, closes, broadcast):
    bounds = (
        "TIMESTAMP_NTZ '2150-01-01' AS opens",
        f"TIMESTAMP_NTZ '{closes}' AS closes",
    )
    intervals_df = materialize(spark.range(5000).selectExpr("id AS key", *bounds))
    points_df = spark.range(10**9).selectExpr(
        "id AS key", "TIMESTAMP_NTZ '2150-01-01' + id * INTERVAL 1 SECOND AS time"
    )
    assert (
        "Broadcast"
        in get_query_plan(
            interval_join(points_df, intervals_df, "key", "time", "opens", "closes")
        )
    ) == broadcast


def test_salted_join_replicates_lookup_only_for_hot_keys(hot):
    uniform_df = hot.withColumn("key", F.expr("string(time)"))
    assert "explode" in get_query_plan(salted_join(hot, periods(hot), ["key"], "time"))
    assert "explode" not in get_query_plan(
        salted_join(uniform_df, periods(uniform_df), ["key"], "time")
    )


@pytest.mark.parametrize("most", [4, 3 * CHUNK_ROWS])
def test_restoring_duplicates_shuffles_only_for_large_counts(spark, most):
    counts_df = spark.range(3).withColumn("copies", F.expr(f"IF(id = 0, {most}, id)"))
    actual = [
        (materialize(df).count(), "Exchange" in get_query_plan(df))
        for df in restore_duplicates_in_parts(counts_df)
    ]
    assert actual == (
        [(7, False)] if most == 4 else [(CHUNK_ROWS + 3, False), (2 * CHUNK_ROWS, True)]
    )


def test_hourly_grid_for_long_stay_is_distributed_across_partitions(spark, folder_of):
    input_dir = folder_of(encounters=[encounter("s1", "p1", at(0), at(10**6))])
    rows_per_partition = dict(
        hourly_vitals_grid(spark, input_dir)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 10**6 + 1
        and max(rows_per_partition.values()) < 0.27 * 10**6
    )


@pytest.mark.parametrize("table", SILVER_TABLES)
def test_silver_plans_use_no_python_udfs_and_only_equi_joins(
    spark, awkward_folder, configure, table
):
    configure(autoBroadcastJoinThreshold=-1)
    plan = get_query_plan(getattr(Layers.open(spark, awkward_folder), table))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_item_filter_is_pushed_down_and_values_are_parsed_once(spark, awkward_folder):
    plan = get_query_plan(Layers.open(spark, awkward_folder).urine)
    assert "StringContains(code,226559)" in plan
    assert (
        "ReadSchema: struct<encounter:string,effectivedatetime:string,valuequantity:string,code:string>"
        in plan
    )
    assert plan.count("regexp_extract") == 2 and "Exchange" not in plan


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = materialize_all([spark.range(1)])
    after_df = materialize(spark.range(1))
    files_exist = [
        SharedPath(spark, df.inputFiles()[0]).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]
