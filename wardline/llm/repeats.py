"""Remove every text window that also occurs in a document with a smaller id, using bounded-size indexes.

Comparing every shard's index with every other shard would be quadratic in the corpus size. Instead, text is
partitioned by content, so that identical windows always reach the same index:

1. A window's *anchor* is the minimum hash of its half-length n-grams. Identical windows have the same anchor, and
   adjacent windows usually share one. The first shuffle carries only anchors and finds those that occur in
   multiple documents. All other windows are guaranteed to be unique and need no index.
2. The passages around shared anchors are sorted by their minimum window hash, which co-locates duplicates and
   near-duplicates regardless of corpus size. Each task indexes its range of passages and deduplicates it locally.
   A passage that occurs in a third of the corpus is reduced to one copy per shard.
3. The remaining windows are bucketed by anchor and indexed again. To avoid skew, an anchor that is too frequent
   for one bucket is replaced by the hash of the whole window.

Hashes are used only for partitioning. Window equality is determined by an index over the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wardline.llm import arrays
from wardline.llm.frames import (
    annotate,
    store,
    text_bytes,
    text_or_empty,
    with_derived_columns,
)
from wardline.llm.hashing import gram_hashes, mix64, sliding_minimum
from wardline.llm.symbols import SymbolSequence, split_ranges_with_overlap
from wardline.llm.workers import prepare_workers, make_text_udf

Batches = Iterator[pa.RecordBatch]

# Hash in blocks of this many bytes so that the working arrays fit in the CPU cache.
_BLOCK_BYTES = 2**18
_WINDOWS_PER_PIECE = 2**16
# A hot anchor must exceed 1 / _MAX_HOT_ANCHORS of all anchor occurrences, which caps the hot list at 32 MB.
_MAX_HOT_ANCHORS = 2**22
_ANCHOR_SCHEMA = "route long, doc long, start int, size int, runs long"
_BYTES_PER_ANCHOR = 32
_LOCATION_SCHEMA = "doc long, variant int, start int, size int"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, text binary"


@dataclass(frozen=True)
class PartitionLayout:
    """Partition sizing settings. They do not affect the results."""

    anchor_bytes: int = 2**25
    """Bytes of anchors that a task sorts at once, and the target bucket size for the first shuffle."""
    passage_bytes: int = 2**22
    """Bytes of passages that a task indexes at once, and the target bucket size for the second shuffle."""
    hot_runs: int = 2**14
    """Occurrence count above which an anchor is a hot key and its windows are spread across all buckets."""


@dataclass(frozen=True)
class RepeatSearch:
    """A duplicate search defined by a symbol type, a window length and an index-based search function.

    `find` takes the passage texts, their document ids and the window length. It returns a mask indicating, for
    each symbol, whether the window starting there also occurs in a passage with a smaller id.
    """

    symbols: type[SymbolSequence]
    bytes_per_symbol: int
    window: int
    find: Callable[[pa.Array, np.ndarray, int], np.ndarray]
    layout: PartitionLayout = PartitionLayout()

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A window holds two symbols at least.")

    def remove_from(
        self, docs: DataFrame, build_columns: Callable[[Column], dict[str, Column]]
    ) -> DataFrame:
        """Add the columns that `build_columns` derives from the result struct (`size`, `removed`, `spans`, `kept`)."""
        spark = docs.sparkSession
        prepare_workers(spark)
        join_key = F.struct(
            F.col("doc_id").cast("long").alias("doc"),
            F.hash(text_or_empty()).alias("variant"),
        )
        corpus_df = docs.select(
            join_key.alias("key"), text_bytes().alias("text")
        ).select("key.*", "text")
        duplicates_df = self._repeats(corpus_df.filter("doc IS NOT NULL"))

        result_schema = "size long, removed long, spans array<struct<start: int, end: int>>, kept binary"
        remove_spans_udf = make_text_udf(
            spark, self._cut, result_schema, 4 * _BLOCK_BYTES
        )
        spans_df = duplicates_df.select(
            F.struct("doc", "variant").alias("key"), "spans"
        )
        annotated_df = annotate(
            docs,
            join_key,
            spans_df,
            lambda matched: {"removed_spans": matched["spans"]},
        )
        return with_derived_columns(
            annotated_df, remove_spans_udf(text_bytes(), "removed_spans"), build_columns
        )

    def _repeats(self, corpus_df: DataFrame) -> DataFrame:
        spark = corpus_df.sparkSession
        num_symbols = (
            corpus_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // self.bytes_per_symbol
        num_runs = int(num_symbols / self._windows_per_run)
        hot_threshold = max(self.layout.hot_runs, num_runs // _MAX_HOT_ANCHORS)
        num_anchor_buckets = (
            num_runs * _BYTES_PER_ANCHOR // self.layout.anchor_bytes + 1
        )
        shared_df = store(
            self._shared_anchors(corpus_df, num_anchor_buckets, hot_threshold)
        )

        # The limit only enforces the size cap. An omitted hot anchor would skew one bucket but lose no data.
        hot_anchors = (
            shared_df.filter("hot IS NOT NULL")
            .select("hot")
            .limit(_MAX_HOT_ANCHORS)
            .toArrow()["hot"]
        )
        broadcast_hot_anchors = spark.sparkContext.broadcast(
            np.sort(hot_anchors.to_numpy().view(np.uint64))
        )
        # Materialise the passages to free the full-text shuffle before the passage shuffle starts.
        candidates_df = corpus_df.join(
            _collect_packed_spans(shared_df.filter("hot IS NULL"), "doc"), "doc"
        )
        passages_df = store(
            candidates_df.mapInArrow(
                self._sortable_passages, f"{_PASSAGE_SCHEMA}, lowest long"
            )
        )
        num_windows = (
            passages_df.agg(F.sum(F.col("size") - (self.window - 1))).first()[0] or 0
        )
        passage_bytes = (self._windows_per_run + self.window) * self.bytes_per_symbol
        num_buckets = (
            int(num_windows / self._windows_per_run * passage_bytes)
            // self.layout.passage_bytes
            + 1
        )

        def map_partition(batches: Batches) -> Batches:
            return self._send_passages(
                batches, broadcast_hot_anchors.value, num_buckets
            )

        def reduce_bucket(packed_batches: Batches) -> Batches:
            return self._receive_passages(packed_batches)

        sort_cols = ("lowest", "doc", "start")
        sorted_df = (
            passages_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("lowest")
        )
        packed_df = sorted_df.mapInArrow(map_partition, _packed_schema(_PASSAGE_SCHEMA))
        return store(
            _collect_packed_spans(
                _partition_by_bucket(packed_df).applyInArrow(
                    reduce_bucket, _LOCATION_SCHEMA
                ),
                "doc",
                "variant",
            )
        )

    @property
    def _windows_per_run(self) -> float:
        """Average number of consecutive windows that share an anchor."""
        return self.window / 4 + 1

    def _anchors(self, values: np.ndarray) -> np.ndarray:
        ngram_length = (self.window + 1) // 2
        return sliding_minimum(
            gram_hashes(values, ngram_length), self.window - ngram_length + 1
        )

    def _shared_anchors(
        self, corpus_df: DataFrame, num_buckets: int, hot_threshold: int
    ) -> DataFrame:
        """Return the spans around anchors that occur in multiple documents, plus a row for each `hot` anchor."""

        def map_partition(batches: Batches) -> Batches:
            runs = map(self._anchor_runs, self._passages(batches))
            for anchors in arrays.coalesce_batches(runs, self.layout.anchor_bytes // 2):
                shared, aggregates = _resolve_shared_anchors(anchors)
                yield from _pack_resolved_locations(
                    _merge_anchor_ranges(shared), num_buckets
                )
                yield from _pack_by_bucket(
                    aggregates, aggregates["route"].to_numpy() % num_buckets
                )

        def reduce_bucket(packed_batches: Batches) -> Batches:
            aggregates = []
            for is_resolved, anchors in _unpack_bucket(
                packed_batches, self.layout.anchor_bytes // 2
            ):
                if not is_resolved:
                    anchors, *aggregates = _resolve_shared_anchors(
                        pa.concat_batches([*aggregates, anchors])
                    )
                yield anchors.select(["doc", "start", "size"]).append_column(
                    "hot", pa.nulls(len(anchors), pa.int64())
                )
            for anchors in aggregates:
                hot_anchors = anchors.filter(anchors["runs"].to_numpy() > hot_threshold)
                yield hot_anchors.select(["doc", "start", "size"]).append_column(
                    "hot", hot_anchors["route"]
                )

        packed_df = corpus_df.mapInArrow(map_partition, _packed_schema(_ANCHOR_SCHEMA))
        return _partition_by_bucket(packed_df).applyInArrow(
            reduce_bucket, "doc long, start int, size int, hot long"
        )

    def _passages(self, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Split documents, or their `spans` if that column exists, into small batches of bounded-length passages."""
        for batch in batches:
            for rows in arrays.byte_slices(batch["text"], _BLOCK_BYTES):
                block = batch[rows]
                symbols = self.symbols(block["text"])
                doc_ranges = symbols.offsets[:-1], symbols.offsets[1:]
                ranges = (
                    _unpack_spans(block["spans"], symbols.offsets)
                    if "spans" in block.schema.names
                    else doc_ranges
                )
                _, starts, ends = split_ranges_with_overlap(
                    *ranges, self.window, _WINDOWS_PER_PIECE
                )
                for chunk in arrays.bounded_slices(
                    arrays.lengths_to_offsets(ends - starts), _BLOCK_BYTES
                ):
                    locations = _to_document_locations(
                        block, symbols.offsets, starts[chunk], ends[chunk]
                    )
                    yield locations.append_column(
                        "text",
                        symbols.texts(starts[chunk], ends[chunk]).cast(pa.binary()),
                    )

    def _sortable_passages(self, batches: Batches) -> Batches:
        """Yield `_passages` with their minimum window hash as `lowest`, which near-duplicates usually share."""
        for passages in self._passages(batches):
            symbols = self.symbols(passages["text"])
            hashes = gram_hashes(symbols.values(), self.window).view(np.int64)
            hashes[~symbols.fitting(self.window)] = np.iinfo(np.int64).max
            yield passages.append_column(
                "lowest", pa.array(np.minimum.reduceat(hashes, symbols.offsets[:-1]))
            )

    def _runs(
        self, routing_keys: np.ndarray, window_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ranges covered by consecutive selected windows with the same routing key."""
        boundaries = np.append(
            arrays.find_run_starts(routing_keys, window_mask), len(window_mask)
        )
        selected_runs = np.flatnonzero(window_mask[boundaries[:-1]])
        return boundaries[selected_runs], boundaries[selected_runs + 1] + (
            self.window - 1
        )

    def _anchor_runs(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        symbols = self.symbols(passages["text"])
        anchors = self._anchors(symbols.values())
        starts, ends = self._runs(anchors, symbols.fitting(self.window))
        locations = _to_document_locations(
            passages, symbols.offsets, starts, ends
        ).drop_columns("variant")
        keyed_locations = locations.add_column(
            0, "route", pa.array(anchors[starts].view(np.int64))
        )
        return keyed_locations.append_column(
            "runs", pa.array(np.ones(len(starts), np.int64))
        )

    def _search(
        self, passages: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, SymbolSequence, np.ndarray]:
        """Index passages and return the duplicate locations, the symbols and a mask of the remaining windows."""
        symbols = self.symbols(passages["text"])
        is_duplicate = self.find(
            passages["text"], passages["doc"].to_numpy(), self.window
        )
        starts, ends = arrays.find_true_runs(is_duplicate)
        duplicates = _to_document_locations(
            passages, symbols.offsets, starts, ends + (self.window - 1)
        )
        return duplicates, symbols, symbols.fitting(self.window) & ~is_duplicate

    def _send_passages(
        self, batches: Batches, hot_anchors: np.ndarray, num_buckets: int
    ) -> Batches:
        min_bytes = self.layout.passage_bytes // 4
        blocks = (
            batch[rows]
            for batch in batches
            for rows in arrays.byte_slices(batch["text"], min_bytes // 4)
        )
        for passages in arrays.coalesce_batches(blocks, min_bytes):
            duplicates, symbols, keep_mask = self._search(passages)
            yield from _pack_resolved_locations(
                duplicates.append_column(
                    "text", pa.nulls(len(duplicates), pa.binary())
                ),
                num_buckets,
            )

            values = symbols.values()
            routing_keys = self._anchors(values)
            if len(hot_anchors):
                is_hot = (
                    hot_anchors.take(
                        np.searchsorted(hot_anchors, routing_keys), mode="clip"
                    )
                    == routing_keys
                )
                routing_keys = np.where(
                    is_hot, gram_hashes(values, self.window), routing_keys
                )
            starts, ends = self._runs(routing_keys, keep_mask)
            chunks = arrays.bounded_slices(
                arrays.lengths_to_offsets(ends - starts), _BLOCK_BYTES
            )
            texts = [
                symbols.texts(starts[chunk], ends[chunk]).cast(pa.binary())
                for chunk in chunks
            ]
            if texts:
                locations = _to_document_locations(
                    passages, symbols.offsets, starts, ends
                )
                yield from _pack_by_bucket(
                    locations.append_column("text", pa.concat_arrays(texts)),
                    routing_keys[starts] % num_buckets,
                )

    def _receive_passages(self, packed_batches: Batches) -> Batches:
        # Process oversized buckets incrementally, retaining only passages that contain a first occurrence.
        retained = []
        for is_resolved, passages in _unpack_bucket(
            packed_batches, 2 * self.layout.passage_bytes
        ):
            if is_resolved:
                yield passages.drop_columns("text")
                continue
            passages = pa.concat_batches([*map(_distinct, retained), passages])
            duplicates, symbols, keep_mask = self._search(passages)
            yield duplicates
            retained = [
                passages.filter(np.logical_or.reduceat(keep_mask, symbols.offsets[:-1]))
            ]

    def _cut(self, texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        symbols = self.symbols(texts)
        is_removed = arrays.ranges_to_mask(
            *_unpack_spans(spans, symbols.offsets), len(symbols)
        )
        starts, ends, span_offsets = arrays.find_true_runs_by_row(
            is_removed, symbols.offsets
        )
        cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
        base_offsets = np.repeat(symbols.offsets[:-1], np.diff(span_offsets))
        merged_spans = arrays.to_struct_array(
            start=(starts - base_offsets).astype(np.int32),
            end=(ends - base_offsets).astype(np.int32),
        )
        return arrays.to_struct_array(
            size=np.diff(symbols.offsets),
            removed=np.diff(cumulative_removed),
            spans=arrays.to_list_array(merged_spans, span_offsets),
            kept=symbols.remainder(
                ~is_removed, symbols.offsets - cumulative_removed
            ).cast(pa.binary()),
        )


def _resolve_shared_anchors(
    anchors: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the records of anchors that occur in multiple documents, and one partial aggregate per anchor.

    The aggregate has size 0 if the anchor is known to be shared. Otherwise it spans all of the anchor's
    occurrences in its only document.
    """
    anchors = anchors.take(np.argsort(anchors["route"].to_numpy()))
    route, doc, start, size, runs = arrays.columns_to_numpy(
        anchors, "route", "doc", "start", "size", "runs"
    )
    group_starts = arrays.find_run_starts(route)
    group_sizes = np.diff(group_starts, append=len(route))
    is_shared = np.logical_or.reduceat(
        (doc != np.repeat(doc[group_starts], group_sizes)) | (size == 0), group_starts
    )
    min_start = np.minimum.reduceat(start, group_starts)
    aggregates = {
        "route": route[group_starts],
        "doc": doc[group_starts],
        "start": min_start,
        "size": (np.maximum.reduceat(start + size, group_starts) - min_start)
        * ~is_shared,
        "runs": np.add.reduceat(runs, group_starts),
    }
    return anchors.filter(
        np.repeat(is_shared, group_sizes) & (size > 0)
    ), pa.record_batch(aggregates)


def _merge_anchor_ranges(anchors: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping anchor ranges within each document."""
    doc, start, size = arrays.columns_to_numpy(anchors, "doc", "start", "size")
    doc_ids, doc_indices = np.unique(doc, return_inverse=True)
    starts, ends = arrays.merge_overlapping_ranges(
        (doc_indices << 32) + start, (doc_indices << 32) + start + size
    )
    zeros = np.zeros(len(starts), np.int64)
    locations = {
        "doc": doc_ids[starts >> 32],
        "start": starts.astype(np.int32),
        "size": (ends - starts).astype(np.int32),
    }
    return pa.record_batch({"route": zeros, **locations, "runs": zeros})


def _to_document_locations(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert batch-relative symbol ranges to document locations. Rows may be whole documents or passages."""
    rows = arrays.find_row_indices(offsets, starts)
    base_offsets = (
        batch["start"].to_numpy()[rows] if "start" in batch.schema.names else 0
    )
    span_columns = {
        "start": (starts - offsets[rows] + base_offsets).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "variant": batch["variant"].take(rows),
            **span_columns,
        }
    )


def _collect_packed_spans(locations_df: DataFrame, *keys: str) -> DataFrame:
    """Collect each document's spans as longs, with the start in the high 32 bits and the size in the low 32."""
    return locations_df.groupBy(*keys).agg(
        F.expr("collect_set(shiftleft(bigint(start), 32) + size) AS spans")
    )


def _unpack_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode spans from `_collect_packed_spans` into sorted, non-overlapping symbol ranges within a block."""
    packed, span_offsets = arrays.flatten_list_array(spans)
    rows = arrays.lengths_to_row_indices(np.diff(span_offsets))
    starts = offsets[rows] + (packed >> 32)
    # Candidates are keyed by id only, so spans from another text with the same id may overrun this one.
    ends = np.minimum(starts + (packed & 0xFFFFFFFF), offsets[rows + 1])
    return arrays.merge_overlapping_ranges(starts[starts < ends], ends[starts < ends])


def _distinct(passages: pa.RecordBatch) -> pa.RecordBatch:
    rows = (
        pa.table(passages)
        .group_by(passages.schema.names, use_threads=False)
        .aggregate([])
    )
    return pa.concat_batches(rows.to_batches())


def _packed_schema(record_schema: str) -> str:
    fields = map(str.split, record_schema.split(", "))
    return ", ".join(
        ["bucket int", *(f"{name} array<{data_type}>" for name, data_type in fields)]
    )


def _pack_by_bucket(records: pa.RecordBatch, bucket_ids: np.ndarray) -> Batches:
    """Pack records into one row of arrays per bucket, since per-row shuffle overhead exceeds the record size."""
    if len(records):
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(-int(np.abs(bucket_ids).max()) - 1)),
            kind="stable",
        )
        bucket_ids = bucket_ids[order].astype(np.int32)
        bucket_starts = arrays.find_run_starts(bucket_ids)
        columns = [
            arrays.to_list_array(column, np.append(bucket_starts, len(order)))
            for column in records.take(order).columns
        ]
        yield pa.record_batch(
            [pa.array(bucket_ids[bucket_starts]), *columns],
            names=["bucket", *records.schema.names],
        )


def _pack_resolved_locations(locations: pa.RecordBatch, num_buckets: int) -> Batches:
    """Pack locations resolved on the map side under negative bucket ids, which reducers pass through."""
    bucket_ids = mix64(locations["doc"].to_numpy().view(np.uint64)) % num_buckets
    return _pack_by_bucket(locations, -1 - bucket_ids.astype(np.int64))


def _partition_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Assign buckets to partitions round-robin. Hash partitioning would give some tasks several times their share."""
    num_partitions = int(
        packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return packed_df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _unpack_bucket(
    packed_batches: Batches, min_bytes: int
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Yield `(is_resolved, records)` for one bucket. Resolved records come from `_pack_resolved_locations`."""
    for batch in arrays.coalesce_batches(packed_batches, min_bytes):
        records = {
            name: batch[name].flatten()
            for name in batch.schema.names
            if name != "bucket"
        }
        yield batch["bucket"][0].as_py() < 0, pa.record_batch(records)
