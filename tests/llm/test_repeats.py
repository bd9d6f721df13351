"""Test byte- and word-level substring deduplication against a brute-force index of all windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    Rows,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
)
from tests.shuffles import shuffled
from wardline.llm.frames import store
from wardline.llm.repeated_bytes import remove_repeated_bytes
from wardline.llm.repeated_words import remove_repeated_words
from wardline.llm.repeats import PartitionLayout

# Low limits force many overflowing buckets and make anchors qualify as hot keys.
SMALL_LAYOUT = PartitionLayout(anchor_bytes=20_000, passage_bytes=6000, hot_runs=8)


def overlapping_rows() -> Rows:
    """Return rows that embed excerpts of a few passages in random text. About a third are duplicates of one text."""
    generator = TextGenerator(1)
    passages = [generator.words(40) for _ in range(6)]
    rows = []
    for doc_id in generator.sample(range(1000), 240):
        words = generator.choice(passages)[generator.randrange(15) :][
            : generator.choice([5, 12, 13, 14, 40])
        ]
        text = f"{generator.text(generator.randrange(9))} {generator.choice([' ', ' ', chr(10) * 2]).join(words)} {generator.text(4)}"
        rows.append((doc_id, generator.choice([text, text, " ".join(passages[0])])))
    return [
        *rows,
        (2001, "la " * 300),
        (2000, "la " * 20 + generator.text(20) * 2),
        (1, None),
        (None, rows[0][1]),
    ]


def brute_force_remove_repeats(
    rows: Rows, tokenize: Callable, window_size: int
) -> Iterator[tuple[int | None, int, list, list[dict]]]:
    """Yield the id, token count, retained tokens and removed spans for each row."""
    tokenized_rows = [
        (doc_id, tokenize((text or "").encode())) for doc_id, text in rows
    ]
    min_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(tokens) - window_size + 1):
            min_doc_ids.setdefault(tokens[start : start + window_size], doc_id)
    for doc_id, tokens in tokenized_rows:
        removed_mask = bytearray(len(tokens))
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[tokens[start : start + window_size]] < doc_id
            ):
                removed_mask[start : start + window_size] = b"\x01" * window_size
        runs = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(tokens)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(tokens), [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ], spans


CASES = pytest.mark.parametrize(
    ("build", "layout"),
    [(odd_rows, PartitionLayout()), (overlapping_rows, SMALL_LAYOUT)],
)


@CASES
def test_removes_repeated_bytes(spark, build, layout):
    rows = build()
    result_df = store(
        remove_repeated_bytes(
            make_documents(spark, rows),
            shard_bytes=layout.passage_bytes // 8,
            layout=layout,
        )
    )
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), spans, bytes(kept_bytes))
        for doc_id, size, kept_bytes, spans in brute_force_remove_repeats(
            rows, bytes, 50
        )
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id", "n_bytes", "n_removed", "n_spans", "removed_spans", "kept_bytes"
        ),
        expected,
    )
    assert_extra_columns_preserved(result_df, "removed_spans")


@CASES
def test_removes_repeated_words(spark, build, layout):
    rows = build()
    result_df = store(
        remove_repeated_words(
            make_documents(spark, rows),
            shard_words=layout.passage_bytes // 16,
            layout=layout,
        )
    )
    expected = [
        (doc_id, size, size - len(kept_words), spans, b" ".join(kept_words).decode())
        for doc_id, size, kept_words, spans in brute_force_remove_repeats(
            rows, lambda text: tuple(text.split()), 13
        )
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
        ),
        expected,
    )
    assert_extra_columns_preserved(result_df, "removed_spans")


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_removes_nothing_from_texts_shorter_than_window(spark, remove, rows):
    assert_rows_equal(
        remove(make_documents(spark, rows)).select("doc_id", "n_removed"),
        [(doc_id, 0) for doc_id, _ in rows],
    )


def test_deduplicates_distant_copies_before_chunking_to_limit_shuffle_size(
    spark, configure
):
    configure(shuffle_partitions=2)
    texts = [TextGenerator(seed).randbytes(3000).hex(" ", 10) for seed in range(60)]
    docs = make_documents(spark, list(enumerate(texts * 6)))
    with shuffled(spark) as shuffle_metrics:
        result_df = remove_repeated_words(
            docs, layout=PartitionLayout(passage_bytes=2**18)
        )
    assert_rows_equal(
        result_df.select("doc_id", "n_removed"),
        [(doc_id, 300 * (doc_id >= 60)) for doc_id in range(360)],
    )
    assert shuffle_metrics["bytes"] < 3.4 * 6 * sum(map(len, texts))
