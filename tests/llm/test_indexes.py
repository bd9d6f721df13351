"""Test hash functions and index structures against naive reference implementations."""

from __future__ import annotations

import heapq
import os.path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm import repeated_bytes, repeated_words
from wardline.llm.arrays import flatten
from wardline.llm.bits import HuffmanWaveletTree, WaveletTree, huffman_code_lengths
from wardline.llm.fm_index import FmIndex
from wardline.llm.hashing import gram_hashes, sliding_minimum, hash_spans, split_words
from wardline.llm.perfect_hash import PerfectHash
from wardline.llm.suffix_array import build_lcp_array, build_suffix_array

hypothesis_settings = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)


def repetitive_bytes(parts: list[bytes], least: int = 0) -> st.SearchStrategy[bytes]:
    return st.lists(st.sampled_from(parts), min_size=least, max_size=60).map(b"".join)


@hypothesis_settings
@given(
    repetitive_bytes([b"\x00", b"a", b"\xff", b"abababababab"], least=1),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@hypothesis_settings
@given(
    repetitive_bytes([b"\x00", b"a", b"abababababab"], least=1),
    st.integers(1, 60),
    st.integers(1, 9),
)
def test_lcp_array_supports_sparse_suffix_arrays(text, limit, sample_tenths):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)[
        np.random.default_rng(limit).random(len(data)) < sample_tenths / 10
    ]
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@hypothesis_settings
@given(st.lists(st.integers(0, 10), min_size=1, max_size=200), st.integers(0, 10))
def test_wavelet_tree_rank_and_range_counts(values, symbol):
    tree = WaveletTree(np.array(values), 11)
    ends = np.arange(len(values) + 1)
    symbols = np.full(len(ends), symbol)
    ranks = HuffmanWaveletTree(np.array(values), 11).descend(symbols, ends)
    assert (ranks - ranks[0]).tolist() == [values[:end].count(symbol) for end in ends]
    counts_below = tree.count_below(symbols, np.stack([ends // 2, ends]))
    assert counts_below.tolist() == [
        sum(value < symbol for value in values[end // 2 : end]) for end in ends
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 5) | st.integers(0, 10_000), min_size=1, max_size=60))
def test_huffman_encoded_size_matches_heap_based_reference(counts):
    heap, total_bits = sorted(filter(None, counts)), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        total_bits += merged
        heapq.heappush(heap, merged)
    assert huffman_code_lengths(np.array(counts)) @ np.array(counts) == total_bits


def test_huffman_wavelet_tree_compresses_skewed_data_near_entropy_and_preserves_counts():
    rng = np.random.default_rng(20)
    alphabet_size = 2**16
    values = rng.zipf(1.3, 50_000) % alphabet_size
    tree = HuffmanWaveletTree(values, alphabet_size)
    frequencies = np.unique_counts(values).counts / len(values)
    # Halve the size because half of each cell stores the count of set bits.
    assert (
        8 * tree.nbytes / 2 / len(values) < 1 - frequencies @ np.log2(frequencies) < 8
    )

    symbols = np.append(rng.choice(values, 300), rng.integers(0, alphabet_size, 100))
    spans = np.sort(rng.integers(0, len(values) + 1, (2, len(symbols))), axis=0)
    expected = [
        np.count_nonzero(values[start:end] == symbol)
        for symbol, start, end in zip(symbols, *spans)
    ]
    assert np.diff(tree.descend(symbols, spans), axis=0)[0].tolist() == expected


@pytest.mark.parametrize(
    ("module", "split"), [(repeated_bytes, list), (repeated_words, bytes.split)]
)
@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(-2, 3), repetitive_bytes([b"a ", b"\x00\n", b"a a a b "], 6)
        ),
        min_size=1,
        max_size=8,
    ),
    st.integers(2, 6),
    st.sampled_from([1, 100, 10_000]),
)
def test_finds_windows_repeated_from_earlier_documents_across_shards(
    module, split, passages, window_size, shard_size
):
    tokenized = [(doc_id, tuple(split(text))) for doc_id, text in passages]
    windows = [
        (doc_id, tokens[start : start + window_size])
        for doc_id, tokens in tokenized
        for start in range(len(tokens))
    ]
    min_doc_ids = {window: doc_id for doc_id, window in sorted(windows, reverse=True)}
    doc_ids, texts = zip(*passages)
    repeat_mask = module.repeated_windows(
        pa.array(texts), np.array(doc_ids), window_size, shard_size
    )
    assert repeat_mask.tolist() == [
        len(window) == window_size and min_doc_ids[window] < doc_id
        for doc_id, window in windows
    ]


def test_fm_index_skips_unique_texts_and_searches_duplicates_once(monkeypatch):
    query_lengths = []
    original_long_matches = FmIndex.long_matches

    def long_matches_spy(index, symbols, starts, ends, *args):
        query_lengths.extend(ends - starts)
        return original_long_matches(index, symbols, starts, ends, *args)

    monkeypatch.setattr(FmIndex, "long_matches", long_matches_spy)
    texts = [
        b" ".join(b"%d-%d" % (doc_id, pos) for pos in range(20))
        for doc_id in range(100)
    ]
    repeat_mask = repeated_words.repeated_windows(
        pa.array(texts + texts[:1] * 100), np.arange(200), 13, 10_000
    )
    assert repeat_mask.reshape(200, 20).sum(axis=1).tolist() == [0] * 100 + [8] * 100
    assert query_lengths == [20]


def test_hash_collisions_are_not_reported_as_repeats(monkeypatch):
    monkeypatch.setattr(
        repeated_words, "gram_hashes", lambda values, _: np.zeros_like(values)
    )
    repeat_mask = repeated_words.repeated_windows(
        pa.array([b"a b c", b"d e f", b"b a e f"]), np.arange(3), 2, 4
    )
    assert np.flatnonzero(repeat_mask).tolist() == [8]


@hypothesis_settings
@given(
    st.lists(
        repetitive_bytes([b"a", b"\x00", b" ", b"\x0b", b"\x85", b"12345678" * 4]),
        max_size=6,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = flatten(pa.array(texts, pa.binary()))
    starts, ends, word_offsets = split_words(data, offsets)
    assert np.diff(word_offsets).tolist() == [len(text.split()) for text in texts]
    words = b" ".join(texts).split()
    hashes = hash_spans(data, starts, ends).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.integers(1, 3), min_size=1, max_size=90), st.integers(1, 30))
def test_ngram_hashes_and_sliding_minimum(values, window_size):
    ngrams = [
        tuple(values[start : start + window_size]) for start in range(len(values))
    ]
    hashes = gram_hashes(np.array(values, np.uint8), window_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
    assert sliding_minimum(np.array(values), window_size).tolist() == list(
        map(min, ngrams)
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_perfect_hash_is_minimal(count):
    keys = np.column_stack([np.zeros(count), np.arange(count)]).astype(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(
        -1 <= slot < count
        for slot in perfect_hash.slots(np.ones((9, 2), np.uint64).cumsum(axis=0))
    )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.zeros((2, 4), np.uint64))
