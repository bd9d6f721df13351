"""Test benchmark contamination detection against a brute-force sliding-window reference."""

from __future__ import annotations

import pytest
import regex

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    Rows,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
)
from wardline.llm.decontamination import OverlapRule, find_contamination

RULE = OverlapRule()


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlaps(text: str | None, items: Rows) -> list[dict]:
    words, overlaps = tokenize_words(text), []
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        min_matches, windows = RULE.words_needed(min(len(item), 16)), []
        for offset in range(-len(item), len(words)) if len(item) >= 6 else ():
            matches = [
                pos
                for pos, word in enumerate(item, offset)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            windows += [
                [pos for pos in matches if start <= pos < start + 16]
                for start in matches
            ]
        if windows := [window for window in windows if len(window) >= min_matches]:
            span = {"start": min(map(min, windows)), "end": max(map(max, windows)) + 1}
            overlaps.append(
                {"item_id": item_id, **span, "matched_words": max(map(len, windows))}
            )
    return overlaps


def test_detects_overlaps_with_word_substitutions(spark):
    generator = TextGenerator(6)
    items = [
        *enumerate(map(generator.text, (40, 25, 16, 14, 11, 6, 5))),
        (7, None),
        (8, ""),
    ]
    rows = []
    for doc_id in range(250):
        words = generator.choice(items[:7])[1].split()[
            generator.choice([0, 0, 0, 2]) :
        ][: generator.choice([12, 13, 16, 40])]
        passage = generator.edited(
            " ".join(words), generator.randint(0, min(5, len(words)))
        )
        variant = generator.choice(
            [passage, passage.upper(), passage.replace(" ", ",\n")]
        )
        rows.append(
            (
                doc_id,
                f"{generator.text(generator.randrange(14))} {variant} {generator.text(generator.randrange(3))}",
            )
        )

    result_df = find_contamination(
        make_documents(spark, rows), make_documents(spark, items * 2, "item_id")
    )
    expected = [(doc_id, brute_force_overlaps(text, items)) for doc_id, text in rows]
    assert 50 < sum(bool(overlaps) for _, overlaps in expected) < 200
    assert_rows_equal(result_df.select("doc_id", "overlaps"), expected)
    assert_extra_columns_preserved(result_df, "contaminated")


def test_contamination_threshold_is_thirteen_matching_words(spark):
    item = TextGenerator(7).words(40)
    rows = [(count, " ".join(item[5 : 5 + count])) for count in (12, 13)]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_documents(spark, [(1, " ".join(item))], "item_id"),
    )
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(12, False), (13, True)]
    )


def test_checks_edge_case_rows_independently_without_truncation(spark):
    rows = odd_rows()
    passages = [dict(rows)[doc_id][-300:] for doc_id in (-(2**63), 9005, 9007)]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_documents(spark, list(zip((None, 1, 1), passages)), "item_id"),
    )
    expected = [
        (doc_id, text, any(passage in (text or "") for passage in passages))
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "contaminated"), expected)


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    rows = [(1, TextGenerator(8).text(20))]
    assert find_contamination(
        make_documents(spark, []), make_documents(spark, rows, "item_id")
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, rows), make_documents(spark, [], "item_id")
    )
    assert_rows_equal(result_df.select("contaminated", "overlaps"), [(False, [])])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="every overlap"):
        OverlapRule(masks=("111111",))
