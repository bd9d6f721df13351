"""Test exact deduplication against a brute-force reference that groups by text."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    Rows,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
)
from wardline.llm import exact_duplicates
from wardline.llm.exact_duplicates import (
    History,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def brute_force_exact_duplicates(rows: Rows) -> list[tuple]:
    results, rows = [], [(doc_id, to_lowercase_bytes(text)) for doc_id, text in rows]
    for doc_id, text in rows:
        matching_ids = [other_id for other_id, other_text in rows if other_text == text]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        results.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id))
    return results


@pytest.fixture
def rows(monkeypatch):
    """Return mixed-case duplicates, a third of them sharing one hot key, and force the index to use many shards."""
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_TASK", 16)
    generator = TextGenerator(2)
    texts = [generator.text(3) for _ in range(100)] + ["hot"] * 50
    return [
        *odd_rows(),
        *(
            (doc_id, generator.choice([str, str.upper])(generator.choice(texts)))
            for doc_id in range(300)
        ),
    ]


def test_keeps_largest_id_per_duplicate_group(spark, rows):
    digests = [hashlib.sha256(to_lowercase_bytes(text)).digest() for _, text in rows]
    expected = [
        (*row, digest)
        for row, digest in zip(brute_force_exact_duplicates(rows), digests)
    ]
    assert_rows_equal(find_exact_duplicates(make_documents(spark, rows)), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    result_df = find_exact_duplicates(
        make_documents(spark, rows), digest=lambda text: bytes([len(text) % 5]) * 32
    )
    assert_rows_equal(result_df.drop("digest"), brute_force_exact_duplicates(rows))


def test_saved_history_takes_precedence_and_new_texts_are_grouped_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "DIGESTS_PER_TASK", 1)
    History.of(make_documents(spark, [(1, "old"), (2, "OLD"), (3, "withdrawn")])).save(
        str(tmp_path / "index")
    )
    history = History.load(
        make_documents(spark, [(1, "old"), (2, "OLD")]), str(tmp_path / "index")
    )
    unseen_rows = [(doc_id, f"fresh {doc_id}") for doc_id in range(20, 60)]
    incoming_df = make_documents(
        spark, [(10, "Old"), (11, "new"), (12, "NEW"), (13, "withdrawn"), *unseen_rows]
    )
    expected = [
        (10, 2, 1, False),
        (11, 12, 2, False),
        (12, 12, 2, True),
        (13, 13, 1, True),
        *brute_force_exact_duplicates(unseen_rows),
    ]
    assert_rows_equal(
        find_exact_duplicates(incoming_df, history).drop("digest"), expected
    )


def test_drop_keeps_one_row_when_id_and_text_are_duplicated(spark):
    rows = [(1, "a"), (2, "A"), (3, "é"), (4, "É"), (None, "b"), (5, None), (6, "")]
    docs = (
        make_documents(spark, rows)
        .withColumn("copy", F.explode(F.lit([7, 5])))
        .withColumn("m", F.expr("map(1, 2)"))
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "copy"),
        [(doc_id, 5) for doc_id in (2, 3, 4, None, 6)],
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_extending_history_preserves_keep_ids_and_adds_new_texts(spark):
    history = History.of(make_documents(spark, []))
    for batch in ([(1, "old"), (2, None)], [(3, "OLD"), (4, "new"), (5, "New")]):
        history = history.extended(make_documents(spark, batch))
    result_df = find_exact_duplicates(
        make_documents(spark, [(6, "Old"), (7, "NEW"), (8, ""), (9, "unseen")]), history
    )
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "kept"),
        [(6, 1, False), (7, 5, False), (8, 2, False), (9, 9, True)],
    )
