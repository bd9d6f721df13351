"""Byte-level exact substring deduplication using suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import byte_slices, flatten
from wardline.llm.repeats import PartitionLayout, RepeatSearch
from wardline.llm.suffix_array import build_lcp_array, build_suffix_array
from wardline.llm.symbols import ByteSequence, deduplicate_texts, take_rows


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 2**19,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross document boundaries. Repetition within one
    id does not cause removal. Every row is returned with:

    * `kept_bytes`: the remaining bytes. This is binary because a removal may split a multi-byte character.
    * `removed_spans`: the maximal removed spans, as zero-based byte offsets with exclusive ends.
    * `n_bytes`, `n_removed` and `n_spans`.

    Null text is treated as empty. Rows that share an id are processed separately and not matched against each
    other. Rows with a null id are left intact and do not affect other rows. Long texts are indexed in
    overlapping chunks.
    """
    search = RepeatSearch(
        ByteSequence,
        1,
        window,
        partial(repeated_windows, shard_bytes=shard_bytes),
        layout,
    )
    return search.remove_from(
        docs,
        lambda result: {
            "n_bytes": result["size"],
            "n_removed": result["removed"],
            "n_spans": F.size(result["spans"]).cast("long"),
            "removed_spans": result["spans"],
            "kept_bytes": result["kept"],
        },
    )


def repeated_windows(
    texts: pa.Array, docs: np.ndarray, window: int, shard_bytes: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a window also found in a passage of an earlier document.

    Distinct passages are sharded in document order. Each shard's suffix array yields its distinct windows in
    sorted order, and these are merged with the windows of previous shards by binary search.
    """
    first_rows, inverse = deduplicate_texts(texts, docs)
    distinct_texts = texts.take(first_rows)
    seen_windows = np.zeros(0, f"S{window}")
    seen_doc_ids = np.zeros(0, np.int64)
    earliest_doc_ids = []
    for rows in byte_slices(distinct_texts, shard_bytes):
        shard = ByteSequence(distinct_texts[rows])
        starts, run_starts = _sort_windows(shard, window)
        windows = np.ndarray(
            len(shard) - window + 1, seen_windows.dtype, shard.data, strides=(1,)
        )[starts[run_starts]]
        window_doc_ids = np.minimum.reduceat(
            np.repeat(docs[first_rows[rows]], np.diff(shard.offsets))[starts],
            run_starts,
        )

        insert_idx = np.searchsorted(seen_windows, windows)
        is_seen = insert_idx < len(seen_windows)
        is_seen[is_seen] = seen_windows[insert_idx[is_seen]] == windows[is_seen]
        window_doc_ids[is_seen] = seen_doc_ids[insert_idx[is_seen]]
        if rows.stop < len(distinct_texts):
            seen_windows = np.insert(
                seen_windows, insert_idx[~is_seen], windows[~is_seen]
            )
            seen_doc_ids = np.insert(
                seen_doc_ids, insert_idx[~is_seen], window_doc_ids[~is_seen]
            )

        earliest_doc_ids.append(np.full(len(shard), np.iinfo(np.int64).max))
        earliest_doc_ids[-1][starts] = np.repeat(
            window_doc_ids, np.diff(run_starts, append=len(starts))
        )

    earliest_doc_ids = np.concatenate(earliest_doc_ids)
    offsets = flatten(distinct_texts)[1]
    repeat_masks = []
    for rows in byte_slices(texts, shard_bytes):
        window_doc_ids, row_offsets = take_rows(
            earliest_doc_ids, offsets, inverse[rows]
        )
        repeat_masks.append(
            window_doc_ids < np.repeat(docs[rows], np.diff(row_offsets))
        )
    return np.concatenate(repeat_masks)


def _sort_windows(shard: ByteSequence, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's window offsets sorted by content, and the index where each run of equal windows starts."""
    suffix_array = build_suffix_array(shard.data)
    starts = suffix_array.compress(shard.fitting(window).take(suffix_array))
    return starts, np.flatnonzero(build_lcp_array(shard.data, starts, window) < window)
