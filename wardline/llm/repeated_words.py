"""Word n-gram deduplication using FM-indexes."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.arrays import (
    bounded_slices,
    ranges_to_mask,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    find_run_starts,
    find_true_runs,
    merge_overlapping_ranges,
)
from wardline.llm.fm_index import FmIndex
from wardline.llm.hashing import gram_hashes
from wardline.llm.repeats import PartitionLayout, RepeatSearch
from wardline.llm.symbols import (
    WordSequence,
    deduplicate_texts,
    split_ranges_with_overlap,
    take_rows,
)

# Typical word length including a space. Only used to estimate the number of buckets.
_BYTES_PER_WORD = 6
# Queries run in lockstep, so long passages are split to balance the work across them.
_QUERY_WINDOWS = 32
_QUERIES_PER_BATCH = 2**15


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    shard_words: int = 2**20,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every n-gram of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. N-grams are matched against the original input and
    never cross document boundaries. Repetition within one id does not cause removal. Every row is returned with:

    * `kept_text`: the remaining words, joined by single spaces.
    * `removed_spans`: the maximal removed spans, as zero-based word indices with exclusive ends.
    * `n_words` and `n_removed`.

    Null text is treated as empty. Rows that share an id are processed separately and not matched against each
    other. Rows with a null id keep all their words and do not affect other rows. Long texts are indexed in
    overlapping chunks.
    """
    search = RepeatSearch(
        WordSequence,
        _BYTES_PER_WORD,
        window,
        partial(repeated_windows, shard_words=shard_words),
        layout,
    )
    return search.remove_from(
        docs,
        lambda result: {
            "n_words": result["size"],
            "n_removed": result["removed"],
            "removed_spans": result["spans"],
            "kept_text": result["kept"].cast("string"),
        },
    )


def repeated_windows(
    texts: pa.Array, docs: np.ndarray, window: int, shard_words: int
) -> np.ndarray:
    """Return a mask of the word positions that start a window also found in a passage of an earlier document.

    A passage has the same result in every document after the first containing it, so it is queried at most twice.
    """
    first_rows, distinct_idx = deduplicate_texts(texts, docs)
    is_duplicate = docs > docs[first_rows][distinct_idx]
    _, rows, inverse = np.unique(
        2 * distinct_idx + is_duplicate, return_index=True, return_inverse=True
    )
    words = WordSequence(texts.take(rows))
    repeat_mask = _search(words, docs[rows], is_duplicate[rows], window, shard_words)
    return take_rows(repeat_mask, words.offsets, inverse)[0]


def _search(
    words: WordSequence,
    docs: np.ndarray,
    is_duplicate: np.ndarray,
    window: int,
    shard_words: int,
) -> np.ndarray:
    """Compute the `repeated_windows` mask. Passages other than duplicates must be in document order.

    Ranges that may recur in a later document are sharded and indexed. Ranges that may repeat an earlier document
    are queried in batches against each shard that contains an earlier document.
    """
    unique_doc_ids, doc_ranks = np.unique(docs, return_inverse=True)
    lengths = np.diff(words.offsets)
    has_earlier_match, has_later_match = _find_hash_matches(
        words, np.repeat(doc_ranks, lengths), window
    )
    query_ranges, (index_starts, index_ends) = _find_covered_ranges(
        has_earlier_match, window
    ), _find_covered_ranges(has_later_match & np.repeat(~is_duplicate, lengths), window)
    symbols, alphabet_size = words.numbered(
        ranges_to_mask(
            *_find_covered_ranges(has_earlier_match | has_later_match, window),
            len(words),
        )
    )
    _, query_starts, query_ends = split_ranges_with_overlap(
        *query_ranges, window, _QUERY_WINDOWS
    )
    query_docs = doc_ranks[find_row_indices(words.offsets, query_starts)]
    index_docs = doc_ranks[find_row_indices(words.offsets, index_starts)]

    matches = [(query_starts[:0], query_ends[:0])]
    index_lengths = index_ends - index_starts
    for shard in bounded_slices(lengths_to_offsets(index_lengths + 1), shard_words):
        shard_symbols = symbols[
            concat_ranges(index_starts[shard], index_lengths[shard])
        ]
        index = FmIndex(
            shard_symbols,
            lengths_to_offsets(index_lengths[shard]),
            index_docs[shard],
            alphabet_size,
            len(unique_doc_ids),
        )
        later_queries = np.flatnonzero(query_docs > index_docs[shard.start])
        for batch in np.array_split(
            later_queries, len(later_queries) // _QUERIES_PER_BATCH + 1
        ):
            matches.append(
                index.long_matches(
                    symbols,
                    query_starts[batch],
                    query_ends[batch],
                    query_docs[batch],
                    window,
                )
            )
    match_starts, match_ends = np.concatenate(matches, axis=1)
    return ranges_to_mask(
        *merge_overlapping_ranges(match_starts, match_ends - (window - 1)), len(words)
    )


def _find_hash_matches(
    words: WordSequence, doc_ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over window starts: whether the window's hash occurs in an earlier document, and in a later one.

    This is only a prefilter. Hashes can collide, so the FM-index verifies the remaining candidates.
    """
    starts = np.flatnonzero(words.fitting(window))
    hashes = gram_hashes(words.values(), window)
    starts = starts[np.argsort(hashes[starts])]
    run_starts = find_run_starts(hashes[starts])
    doc_ranks = doc_ranks[starts]
    run_lengths = np.diff(run_starts, append=len(starts))
    has_earlier_match, has_later_match = np.zeros((2, len(words)), bool)
    has_earlier_match[starts] = doc_ranks > np.repeat(
        np.minimum.reduceat(doc_ranks, run_starts), run_lengths
    )
    has_later_match[starts] = doc_ranks < np.repeat(
        np.maximum.reduceat(doc_ranks, run_starts), run_lengths
    )
    return has_earlier_match, has_later_match


def _find_covered_ranges(
    start_mask: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged word ranges covered by the windows flagged in `start_mask`."""
    starts, ends = find_true_runs(start_mask)
    return merge_overlapping_ranges(starts, ends + (window - 1))
