"""Exact deduplication using a minimal perfect hash index over the digests of previously seen documents.

Texts are duplicates if they are identical after ASCII lowercasing. Grouping shuffles only digests. Full texts are
shuffled only for candidate duplicates and their canonical documents (`winner`), to compare them byte for byte.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import to_binary_array, flatten, to_list_array
from wardline.llm.bits import BitVector
from wardline.llm.frames import (
    LOWEST_ID,
    doc_id_from_key,
    semi_join_keys,
    row_key,
    store,
    select_kept_documents,
    text_bytes,
    text_or_empty,
)
from wardline.llm.perfect_hash import PerfectHash
from wardline.llm.workers import make_text_udf
from wardline.operators.frames import union_by_name
from wardline.operators.joins import adaptive_skew_join

DIGESTS_PER_TASK = 2**15
_ROW_KEY_TYPE = "struct<doc: long, variant: long>"
_INDEX_SCHEMA = f"shard int, shards int, level_sizes array<long>, bits binary, digests binary, winners array<{_ROW_KEY_TYPE}>"


def sha256(text: bytes) -> bytes:
    """Compute the default SHA-256 digest. Custom digest functions must also return 32 bytes."""
    return hashlib.sha256(text).digest()


@dataclass(frozen=True)
class History:
    """Previously seen documents and an index of their distinct digests, with one row per shard.

    Each index row holds a minimal perfect hash function and its slots. A slot stores the full digest and the row
    key of its canonical document.
    """

    docs: DataFrame
    index: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, digest: Callable[[bytes], bytes] = sha256) -> History:
        """Index the documents. Among duplicates, the one with the largest id is canonical."""
        return cls(docs, _build_index(_compute_digests(docs, digest)))

    def extended(
        self, docs: DataFrame, digest: Callable[[bytes], bytes] = sha256
    ) -> History:
        """Return the history with `docs` added, keeping existing canonical documents without rereading their texts."""
        new_entries = _compute_digests(docs, digest).withColumn("earlier", F.lit(False))
        existing_entries = self.index.select("digests", "winners").mapInArrow(
            _slots, f"digest binary, key {_ROW_KEY_TYPE}"
        )
        all_entries = union_by_name(
            [new_entries, existing_entries.withColumn("earlier", F.lit(True))]
        )
        canonical_keys = all_entries.groupBy("digest").agg(
            F.max(F.struct("earlier", "key"))["key"].alias("key")
        )
        return History(
            union_by_name(df.select("doc_id", "text") for df in (self.docs, docs)),
            _build_index(store(canonical_keys)),
        )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet table."""
        self.index.write.parquet(path)

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> History:
        """Load a saved index. `docs` holds the documents that its row keys refer to."""
        return cls(docs, docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path))


def find_exact_duplicates(
    docs: DataFrame,
    history: History | None = None,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `digest` of the lowercased text for each input row.

    Texts found in the history map to its canonical document. The rest are deduplicated among themselves, keeping
    the largest id. `group_size` counts only rows of `docs`. Without a history, the upper half of the documents by
    id is indexed first and used as the history, so the largest id is kept in every group.

    Null text is treated as empty, and null ids have the lowest priority. Identical rows get the same result. Among
    case variants that share an id, one is kept deterministically. Digest collisions never merge different texts.
    """
    flagged = _flag_duplicates(docs, history, digest)
    return flagged.select(
        "doc_id",
        doc_id_from_key(F.col("winner")).alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates` with all input columns. Repeated rows appear only once."""
    return select_kept_documents(
        docs, row_key(LOWEST_ID), _flag_duplicates(docs, history, sha256)
    )


def _flag_duplicates(
    docs: DataFrame, history: History | None, digest: Callable[[bytes], bytes]
) -> DataFrame:
    doc_digests = _compute_digests(docs, digest)
    if history is None:
        median_id = doc_digests.agg(F.percentile_approx("key.doc", 0.5)).first()[0]
        index = _build_index(doc_digests.filter(F.col("key.doc") >= F.lit(median_id)))
        sources = [docs]
    else:
        index = history.index
        sources = [docs, history.docs]

    matches = store(
        adaptive_skew_join(
            doc_digests, _look_up_digests(doc_digests, index), ["digest"]
        )
    )
    false_matches = _find_false_matches(matches, sources)
    if not false_matches.isEmpty():
        matches = _regroup_false_matches(matches, false_matches)
    return matches.withColumn("kept", F.col("key") == F.col("winner"))


def _compute_digests(docs: DataFrame, digest: Callable[[bytes], bytes]) -> DataFrame:
    def hash_lowercased(texts: pa.Array) -> pa.Array:
        return pa.array(
            [digest(text.lower()) for text in texts.to_pylist()], pa.binary()
        )

    digest_udf = make_text_udf(docs.sparkSession, hash_lowercased, "binary", 2**22)
    return store(
        docs.select(
            "doc_id",
            row_key(LOWEST_ID).alias("key"),
            digest_udf(text_bytes()).alias("digest"),
        )
    )


def _digest_partition(num_partitions: int, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(salt)), F.lit(num_partitions)).cast("int")


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten(digests.combine_chunks())[0].view(np.uint64).reshape(-1, 4)


def _slots(index: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in index:
        data, _ = flatten(batch["digests"])
        digests = to_binary_array(data, np.arange(0, len(data) + 1, 32)).cast(
            pa.binary()
        )
        yield pa.record_batch({"digest": digests, "key": batch["winners"].flatten()})


def _build_index(doc_digests: DataFrame) -> DataFrame:
    num_shards = doc_digests.count() // DIGESTS_PER_TASK + 1

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = _digests_to_keys(entries["digest"])
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        return pa.table(
            {
                "shard": entries["shard"][:1],
                "shards": pa.array([num_shards], pa.int32()),
                "level_sizes": [perfect_hash.level_sizes],
                "bits": [perfect_hash.bits.cells.tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": to_list_array(
                    entries["winner"].combine_chunks().take(slot_order),
                    np.array([0, len(keys)]),
                ),
            }
        )

    canonical_keys = doc_digests.groupBy("digest").agg(F.max("key").alias("winner"))
    return store(
        canonical_keys.withColumn("shard", _digest_partition(num_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def _look_up_digests(doc_digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return each distinct digest's `group_size` and `winner`: its indexed row key if any, else its largest key."""
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    # Replicate the index shards to keep tasks small when the new documents outnumber the history.
    num_replicas = doc_digests.count() // (num_shards * 4 * DIGESTS_PER_TASK) + 1

    def probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
        canonical_keys = groups["winner"].combine_chunks()
        if len(shard) and len(groups):
            cells = np.frombuffer(shard["bits"][0].as_py(), np.int64)
            keys = _digests_to_keys(groups["digest"])
            slots = PerfectHash(
                tuple(shard["level_sizes"][0].as_py()), BitVector(cells)
            ).slots(keys)
            is_indexed = (slots >= 0) & (
                _digests_to_keys(shard["digests"])[slots] == keys
            ).all(axis=1)
            candidates = pa.concat_arrays(
                [canonical_keys, shard["winners"][0].values.cast(canonical_keys.type)]
            )
            canonical_keys = candidates.take(
                np.where(is_indexed, len(groups) + slots, np.arange(len(groups)))
            )
        return groups.select(["digest", "group_size"]).append_column(
            "winner", canonical_keys
        )

    groups = doc_digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max("key").alias("winner")
    )
    probe_side = groups.withColumns(
        {
            "shard": _digest_partition(num_shards),
            "copy": _digest_partition(num_replicas, salt=1),
        }
    ).groupBy("shard", "copy")
    index_side = index.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    ).groupBy("shard", "copy")
    return probe_side.cogroup(index_side).applyInArrow(
        probe_shard, f"digest binary, group_size long, winner {_ROW_KEY_TYPE}"
    )


def _ascii_lower(text: str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _find_false_matches(matches: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Return the `key` and lowercased text (`folded`) of candidates whose canonical text is missing or different."""
    candidate_pairs = matches.filter("key != winner").select("key", "winner")
    keys_to_fetch = store(
        candidate_pairs.select(F.explode(F.array("key", "winner"))).distinct()
    )
    texts = union_by_name(
        docs.select(row_key(LOWEST_ID).alias("key"), text_or_empty().alias("text"))
        for docs in sources
    )
    fetched_texts = store(semi_join_keys(texts, F.col("key"), keys_to_fetch).distinct())

    canonical_texts = fetched_texts.toDF("winner", "winner_text")
    text_pairs = adaptive_skew_join(
        fetched_texts.join(candidate_pairs.distinct(), "key"),
        canonical_texts,
        ["winner"],
        "left",
    )
    texts_match = (F.col("text") == F.col("winner_text")) | (
        _ascii_lower("text") == _ascii_lower("winner_text")
    )
    return store(
        text_pairs.filter(~texts_match.eqNullSafe(True)).select(
            "key", _ascii_lower("text").alias("folded")
        )
    )


def _regroup_false_matches(matches: DataFrame, false_matches: DataFrame) -> DataFrame:
    """Regroup rows that failed the byte comparison by their full lowercased text, and recompute all group sizes."""
    canonical_keys = false_matches.groupBy("folded").agg(
        F.max("key").alias("own_winner")
    )
    reassigned = adaptive_skew_join(false_matches, canonical_keys, ["folded"]).drop(
        "folded"
    )
    resolved_key = F.coalesce("own_winner", "winner").alias("winner")
    resolved = adaptive_skew_join(matches, reassigned, ["key"], "left").select(
        "doc_id", "key", "digest", resolved_key
    )
    return store(
        adaptive_skew_join(
            resolved,
            resolved.groupBy("winner").agg(F.count("*").alias("group_size")),
            ["winner"],
        )
    )
