"""Test shard assignment against the cumulative size of the sorted rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
)
from tests.test_scaling import get_query_plan
from wardline.llm.sharding import assign_shards, write_shards


@pytest.fixture(autouse=True)
def several_ranges(configure):
    configure(adaptive_coalescePartitions_enabled=False)


def size_of(row) -> int:
    return len((row.text or "").encode()) + 1


def group_by_shard(rows: list) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that slots are contiguous."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(
    "rows",
    [
        odd_rows(),
        [(7, "same")] * 50 + list(enumerate(map(TextGenerator(9).text, range(100)))),
    ],
)
def test_rows_are_assigned_to_shards_by_midpoint_offset(spark, rows):
    result = assign_shards(make_documents(spark, rows), 5)
    ordered_rows = [
        row for shard in group_by_shard(result.collect()).values() for row in shard
    ]
    assert [row.doc_id for row in ordered_rows] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is not None, id_)
    )
    end_offsets = list(accumulate(map(size_of, ordered_rows)))
    assert all(
        row.shard == (2 * end - size_of(row)) * 5 // (2 * end_offsets[-1])
        for row, end in zip(ordered_rows, end_offsets)
    )
    assert_extra_columns_preserved(result, "shard")
    assert not any(
        keyword in get_query_plan(result)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_small_groups_are_colocated_and_hot_key_is_split(spark):
    generator = TextGenerator(10)
    texts = (
        [generator.text(5) for _ in range(200)] * 3
        + [generator.text(5)] * 400
        + [generator.text(30), None, None]
    )
    shards = group_by_shard(
        assign_shards(
            make_documents(spark, list(enumerate(texts))), 16, group=F.col("text")
        ).collect()
    )
    shard_sizes = [sum(map(size_of, shard)) for shard in shards.values()]
    max_row_size = max(size_of(row) for shard in shards.values() for row in shard)
    assert len(shard_sizes) == 16 and all(
        abs(size - sum(shard_sizes) / 16) <= max_row_size for size in shard_sizes
    )
    shards_per_text = Counter(
        text for shard in shards.values() for text in {row.text for row in shard}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        texts[600]
    ]


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        make_documents(spark, [(doc_id, "x") for doc_id in range(9)]),
        str(tmp_path / "shards"),
        3,
    )
    assert sorted(
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ) == [3, 4, 5]


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_documents(spark, []), 4, group=F.col("text")).isEmpty()
