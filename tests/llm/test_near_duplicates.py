"""Test MinHash signatures against expected match rates, and near-duplicate clusters against an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    Rows,
    make_documents,
    odd_rows,
    to_utf8_array,
)
from wardline.llm.classes import find_connected_components
from wardline.llm.frames import store
from wardline.llm.minhash import Bags, build_shingle_bags, compute_signatures
from wardline.llm.near_duplicates import Similarity, find_near_duplicates


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_near_duplicates(rows: Rows) -> list[tuple]:
    bags = [
        {
            (shingle, occurrence)
            for shingle, count in count_shingles(text).items()
            for occurrence in range(count)
        }
        for _, text in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(bags[a] & bags[b]) >= 4 * (len(bags[a]) + len(bags[b])):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if index in merged else members
                for index, members in enumerate(clusters)
            ]
    keep_ids = [
        min({rows[index][0] for index in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], keep_id, len(members), row[0] == keep_id)
        for row, keep_id, members in zip(rows, keep_ids, clusters)
    ]


def crowded_rows() -> Rows:
    """Return rows that produce large LSH buckets, with similarities both above and below the threshold."""
    generator = TextGenerator(3)
    hot_text = generator.text(150)
    passage = generator.text(90)
    edit_chain = [generator.text(100)]
    boundary_words = generator.words(104)
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *[hot_text.upper()] * 90,
        *(generator.edited(hot_text, generator.randint(1, 6)) for _ in range(60)),
        *(f"{passage} {generator.text(generator.randint(8, 40))}" for _ in range(60)),
        *(
            generator.edited(f"{passage} {suffix}", 1)
            for suffix in [generator.text(14) for _ in range(12)] * 2
        ),
        *edit_chain,
        *(" ".join(boundary_words[:length]) for length in (104, 84, 67)),
        *("ho " * count for count in (4, 5, 44, 54, 200)),
    ]
    return list(zip(generator.sample(range(2000), len(texts)), texts))


@pytest.mark.parametrize(
    ("build", "similarity"),
    [
        (odd_rows, Similarity()),
        (crowded_rows, Similarity()),
        (crowded_rows, Similarity(bands=8, band_rows=1)),
    ],
)
def test_clusters_match_brute_force(spark, build, similarity):
    rows = build()
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows), similarity),
        brute_force_near_duplicates(rows),
    )


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("elements", [1, 7, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    a, b = np.random.default_rng(elements).integers(1, 40, (2, elements))
    bags = Bags(
        np.tile(np.arange(elements, dtype=np.uint64) << 20, 2),
        np.append(a, b),
        np.arange(3) * elements,
    )
    sig_a, sig_b = compute_signatures(bags, 4000)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "one", *map(TextGenerator(4).text, (5, 6, 50, 5000))]
    unbatched = [
        compute_signatures(build_shingle_bags(to_utf8_array([text]), 5), 64)[0]
        for text in texts
    ]
    assert (
        np.array_equal(
            compute_signatures(build_shingle_bags(to_utf8_array(texts), 5), 64),
            unbatched,
        )
        and np.isfinite(unbatched).all()
    )


def test_merges_connected_components_across_tasks(spark):
    edges = [
        *zip(range(150), range(1, 151)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
    ]
    random.Random(5).shuffle(edges)
    node_exprs = (
        f"named_struct('doc', {column}, 'variant', 0L) AS {column}" for column in "ab"
    )
    components_df = find_connected_components(
        store(spark.createDataFrame(edges, "a long, b long").selectExpr(*node_exprs)),
        links_per_task=60,
    )
    roots = dict(
        components_df.selectExpr("node.doc AS node", "root.doc AS root").collect()
    )
    assert sorted(Counter(roots.values()).values()) == [2, 100, 151]
    assert all(node // 1000 == root // 1000 for node, root in roots.items())
