"""Tests for incrementally updated partitioned tables: which partitions are rewritten, and failure recovery."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.records import at
from wardline.sources import logs
from wardline.sources.logs import BatchLog, MergeOnReadTable
from wardline.sources.partitioned import TimePartitioning, CopyOnWriteTable

SCHEMA = "key string, time timestamp_ntz, amount bigint"
INITIAL_ROWS = [("a", at(0), 1), ("b", at(24), 2), ("c", None, 3)]


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(
        F.max("time").alias("time"), F.sum("amount").alias("amount")
    )


@pytest.fixture
def table(spark, tmp_path):
    table = CopyOnWriteTable(
        spark, str(tmp_path / "table"), SCHEMA, TimePartitioning("time")
    )
    table.merge(spark.createDataFrame(INITIAL_ROWS, SCHEMA), add_up, change_id=0)
    return table


def test_merge_rewrites_only_affected_partitions_as_plain_parquet(spark, table):
    files_before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([("a", at(1), 10)], SCHEMA), add_up)
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert_rows_equal(
        spark.read.parquet(str(table.path)).drop("days1"),
        [("a", at(1), 11), *INITIAL_ROWS[1:]],
    )


def test_merge_removes_moved_row_from_old_partition(spark, table):
    table.merge(
        spark.createDataFrame([("a", at(100), 10)], SCHEMA), add_up, moving_keys=["key"]
    )
    assert_rows_equal(table.read(), [("a", at(100), 11), *INITIAL_ROWS[1:]])


def test_merge_skips_replayed_change(spark, table):
    table.merge(spark.createDataFrame(INITIAL_ROWS, SCHEMA), add_up, change_id=0)
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_interrupted_merge_is_applied_exactly_once_on_retry(spark, table, monkeypatch):
    updates_df = spark.createDataFrame([("a", at(1), 10), ("b", at(25), 20)], SCHEMA)
    original_overwrite = table._overwrite_partitions

    def fail_after_one_partition(rows: DataFrame) -> None:
        original_overwrite(rows.filter("key = 'a'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_overwrite_partitions", fail_after_one_partition)
        table.merge(updates_df, add_up, change_id=1)
    table.merge(updates_df, add_up, change_id=1)
    assert_rows_equal(
        table.read(), [("a", at(1), 11), ("b", at(25), 22), INITIAL_ROWS[2]]
    )


def test_revise_rejects_overwriting_unread_partition(table):
    first_day_partitions = table.partitions_of(table.read().filter("key = 'a'"))
    with pytest.raises(ValueError, match="has not read"):
        table.revise(
            first_day_partitions,
            lambda rows: rows.withColumn("time", F.expr("time + INTERVAL 1 DAY")),
        )
    assert_rows_equal(table.read(), INITIAL_ROWS)


def test_mismatched_partitioning_is_rejected(spark, table):
    with pytest.raises(ValueError, match="not partitioned by"):
        CopyOnWriteTable(
            spark, str(table.path), SCHEMA, TimePartitioning("time", 7)
        ).read()


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA, TimePartitioning("time"))
    df = spark.createDataFrame(INITIAL_ROWS, SCHEMA)
    assert log.read().isEmpty()
    assert len(log.append(df, 0)) == 3
    assert len(log.append(df.filter("key = 'a'"), 1)) == 1
    log.append(df, 1)
    assert_rows_equal(
        log.read(), [(*row, batch_id) for row in INITIAL_ROWS for batch_id in (0, 1)]
    )


def test_failed_replace_preserves_existing_rows(spark, table):
    failing_df = spark.createDataFrame(INITIAL_ROWS, SCHEMA).withColumn(
        "amount", F.expr("IF(key = 'c', raise_error('no'), 0L)")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), INITIAL_ROWS)
    table.replace(spark.createDataFrame(INITIAL_ROWS[:1], SCHEMA))
    assert_rows_equal(table.read(), INITIAL_ROWS[:1])


def test_batch_log_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "RUNS_PER_MERGE", 2)
    log = BatchLog(spark, str(tmp_path), SCHEMA, TimePartitioning("time"))
    df = spark.createDataFrame(INITIAL_ROWS, SCHEMA).cache()
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8, 9):
        assert (
            len(log.append(df.filter(F.col("amount") == batch_id % 3 + 1), batch_id))
            == 1
        )
    assert_rows_equal(
        log.read(), [(*INITIAL_ROWS[batch_id % 3], batch_id) for batch_id in range(10)]
    )
    assert log.read(before=9).count() == 9 and len(log.path.children()) == 4


def test_merge_on_read_defers_compaction_and_applies_small_batches_once(
    spark, tmp_path
):
    sums_table = MergeOnReadTable(
        spark,
        str(tmp_path / "sums"),
        SCHEMA,
        TimePartitioning("time"),
        add_up,
        moving_keys=["key"],
    )
    sums_table.add(
        spark.range(5000).selectExpr(
            "md5(string(id)) AS key", "timestamp_ntz'2150-01-01' time", "1L amount"
        ),
        0,
    )
    base_files = set(sums_table.read().inputFiles())
    delta_df = spark.createDataFrame(INITIAL_ROWS, SCHEMA)
    for batch_id in (1, 2, 2):
        sums_table.add(delta_df, batch_id)
    assert base_files < set(sums_table.read().inputFiles())
    assert_rows_equal(
        sums_table.read().filter("length(key) = 1"),
        [(key, time, 2 * amount) for key, time, amount in INITIAL_ROWS],
    )

    sums_table.fold()
    assert spark.read.parquet(str(tmp_path / "sums")).count() == 5003
    for batch_id in (2, 3):
        sums_table.add(delta_df, batch_id)
    assert_rows_equal(
        sums_table.read().filter("length(key) = 1"),
        [(key, time, 3 * amount) for key, time, amount in INITIAL_ROWS],
    )
