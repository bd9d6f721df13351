"""Near-duplicate detection using LSH over DartMinHash signatures, with exact verification of candidate pairs.

Comparing all pairs in an LSH bucket would be quadratic for heavily duplicated texts or common passages. Instead:

1. Exact duplicates are collapsed before banding.
2. Each bucket member is compared only with the bucket's most central member. This connects a cluster of near
   duplicates of any size with about one comparison per member.
3. A bucket whose members still span several clusters may contain more matches. Those members go through an
   exact prefix filter (Xiao, Wang, Lin and Yu, 2008), which generates only cross-cluster pairs.

Bucket sizes are therefore never capped, and the clusters equal those from comparing all pairs in every bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.classes import find_connected_components
from wardline.llm.frames import (
    doc_id_from_key,
    semi_join_keys,
    row_key,
    store,
    select_kept_documents,
    text_bytes,
    utf8_bytes,
)
from wardline.llm.minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from wardline.llm.workers import make_text_udf
from wardline.operators.joins import adaptive_skew_join

# Even a short text generates about a thousand darts, so batches are limited by row count as well as by bytes.
_TEXTS_PER_BATCH = 32
_BLOCK_BYTES = 2**20
# Tolerance so that floating-point error does not reject a similarity equal to the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class Similarity:
    """Matching settings: texts match if the weighted Jaccard similarity of their shingles is at least `threshold`.

    Words are split on ASCII whitespace and lowercased. Shingles are weighted by frequency. With the default
    bands, LSH misses 3 in 100,000 pairs at exactly the threshold, and fewer than one in a billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 26
    band_rows: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `class_size` and `kept` for each row of `docs`.

    A cluster is a connected component of matching texts. Its smallest id is kept and used as `class_id`; null
    ids sort last. `class_size` counts rows. A text shorter than a shingle matches only texts with the same words,
    so null, empty and blank texts form one cluster. Duplicate rows get the same result, and different texts that
    share an id are evaluated separately.
    """
    class_id = doc_id_from_key(F.col("leader")).alias("class_id")
    return _flag_duplicates(docs, similarity).select(
        "doc_id", class_id, "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all columns."""
    return select_kept_documents(docs, row_key(), _flag_duplicates(docs, similarity))


def _flag_duplicates(docs: DataFrame, similarity: Similarity) -> DataFrame:
    hashed_docs = _compute_lsh_buckets(docs, similarity)
    agg_exprs = (
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    distinct_texts = store(hashed_docs.groupBy("digest").agg(*agg_exprs))
    members = _get_bucket_members(distinct_texts)
    bags = _compute_shingle_bags(
        semi_join_keys(docs, row_key(), store(members.select("node").distinct())),
        similarity,
    )

    edges = store(
        _verify_pairs(_generate_star_pairs(members), bags, similarity.threshold)
    )
    components = find_connected_components(edges)
    prefix_pairs = _generate_prefix_pairs(
        bags.join(_get_unresolved_members(members, components), "node"),
        similarity.threshold,
    )
    if not prefix_pairs.isEmpty():
        components = find_connected_components(
            edges.union(store(_verify_pairs(prefix_pairs, bags, similarity.threshold)))
        )

    clustered_texts = store(_with_root(distinct_texts.drop("buckets"), components))
    cluster_stats = clustered_texts.groupBy("root").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered_docs = adaptive_skew_join(
        hashed_docs,
        adaptive_skew_join(clustered_texts, cluster_stats, ["root"]),
        ["digest"],
    )
    return clustered_docs.withColumn("kept", F.col("key") == F.col("leader"))


def _compute_lsh_buckets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.ListArray:
        bags = build_shingle_bags(texts, similarity.shingle_words)
        return compute_band_keys(
            compute_signatures(bags, similarity.bands * similarity.band_rows),
            similarity.bands,
        )

    def hash_in_batches(texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                hash_batch(texts.slice(offset, _TEXTS_PER_BATCH))
                for offset in range(0, len(texts), _TEXTS_PER_BATCH)
            ]
        )

    buckets = make_text_udf(
        docs.sparkSession, hash_in_batches, "array<long>", _BLOCK_BYTES
    )(utf8_bytes())
    digest = F.unhex(F.sha2(text_bytes(), 256))
    return store(
        docs.select(
            "doc_id",
            row_key().alias("key"),
            digest.alias("digest"),
            buckets.alias("buckets"),
        )
    )


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its `centrality` (the total size of those buckets)."""
    entries = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    buckets_per_text = (
        adaptive_skew_join(entries, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            F.sum("members").alias("centrality"),
            F.collect_list(F.struct("bucket", "members")).alias("buckets"),
        )
    )
    return store(buckets_per_text).select("node", "centrality", F.inline("buckets"))


def _compute_shingle_bags(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def extract_shingles(texts: pa.Array) -> pa.ListArray:
        return build_shingle_bags(texts, similarity.shingle_words).occurrences()

    shingles_udf = make_text_udf(
        docs.sparkSession, extract_shingles, "array<long>", _BLOCK_BYTES
    )
    texts = docs.select(
        row_key().alias("node"), utf8_bytes().alias("text")
    ).dropDuplicates(["node"])
    return store(texts.select("node", shingles_udf("text").alias("bag")))


def _generate_star_pairs(members: DataFrame) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    return (
        adaptive_skew_join(members, centres, ["bucket"])
        .selectExpr("node AS a", "b")
        .filter("a != b")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) whose exact similarity is at least `threshold`."""
    pairs_with_bags = adaptive_skew_join(
        adaptive_skew_join(pairs, bags.toDF("a", "bag_a"), ["a"]),
        bags.toDF("b", "bag_b"),
        ["b"],
    )
    min_overlap = _min_required_overlap(F.size("bag_a"), F.size("bag_b"), threshold)
    return pairs_with_bags.filter(
        F.size(F.array_intersect("bag_a", "bag_b")) >= min_overlap
    ).select("a", "b")


def _min_required_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return (size.cast("long") + other_size) * (threshold / (1 + threshold)) - _EPSILON


def _with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members (`node`, `root`) of buckets with unverified cross-cluster pairs. Buckets of two have none."""
    clustered_members = _with_root(
        members.filter("members > 2").select("node", "bucket"), components
    )
    mixed_buckets = (
        clustered_members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        adaptive_skew_join(clustered_members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _generate_prefix_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return all cross-cluster pairs of texts (`node`, `root`, `bag`) that could meet the threshold.

    Shingles are sorted by ascending frequency. The overlap of two texts is bounded by the suffix length
    (`remains`) of each, starting at their first shared shingle, so only a text's rarest shingles need indexing.
    A text with enough unshared shingles is not indexed at all.
    """
    shingles = store(texts).select(
        "node", "root", F.size("bag").alias("size"), F.explode("bag").alias("shingle")
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = (
        adaptive_skew_join(shingles, shared_shingles, ["shingle"])
        .groupBy("node", "root", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    prefix_index = store(
        sorted_shingles.select(
            "node",
            "root",
            "size",
            F.size("shared").alias("all"),
            F.posexplode("shared"),
        )
        .selectExpr("col AS shingle", "node", "root", "size", "`all` - pos AS remains")
        .filter(F.col("remains") >= F.col("size") * threshold - _EPSILON)
    )

    # Every cross-cluster pair has a text outside the shingle's largest cluster, so that cluster needs no self-join.
    cluster_stats = prefix_index.groupBy("shingle", "root").agg(
        F.count("*").alias("texts"), F.min("size").alias("smallest")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(F.struct("texts", "root"))["root"].alias("largest_class"),
        F.min("smallest").alias("smallest"),
    )
    probe_entries = adaptive_skew_join(prefix_index, shingle_stats, ["shingle"]).filter(
        (F.col("root") != F.col("largest_class"))
        & (
            F.col("remains")
            >= _min_required_overlap(F.col("size"), F.col("smallest"), threshold)
        )
    )
    other_entries = prefix_index.toDF(
        "shingle", "other", "other_root", "other_size", "other_remains"
    )
    candidates = adaptive_skew_join(probe_entries, other_entries, ["shingle"]).filter(
        (F.col("root") != F.col("other_root"))
        & (
            F.least("remains", "other_remains")
            >= _min_required_overlap(F.col("size"), F.col("other_size"), threshold)
        )
    )
    pair_cols = F.least("node", "other").alias("a"), F.greatest("node", "other").alias(
        "b"
    )
    return store(candidates.select(*pair_cols).distinct())
