"""Weighted MinHash signatures of word shingles using DartMinHash (Christiani, 2020).

Each element's hash seeds a set of random points ("darts") in the weight-rank plane. A text hits the darts of its
elements that lie below their weights. Each dart maps to one signature coordinate, which stores the minimum rank
among its hits. Two texts then match in a coordinate with probability equal to their weighted Jaccard similarity.
Only low-rank darts need to be generated, so k coordinates for n elements cost about n + k log k steps instead
of n k.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_run_starts,
)
from wardline.llm.hashing import GOLDEN_RATIO_64, gram_hashes, mix64, odd_multipliers
from wardline.llm.symbols import WordSequence

# Poisson CDF of the number of darts in a unit-area cell, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)


class Bags(NamedTuple):
    """Distinct elements and their positive weights for a batch of texts. Every text has at least one element."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def occurrences(self) -> pa.ListArray:
        """Expand elements to one distinct value per unit of weight, so set Jaccard equals weighted Jaccard."""
        occurrence_hashes = (
            np.repeat(self.elements, self.weights)
            + concat_ranges(0, self.weights).view(np.uint64) * GOLDEN_RATIO_64
        )
        return to_list_array(
            occurrence_hashes.view(np.int64),
            lengths_to_offsets(self.weights)[self.offsets],
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Hash and count each text's shingles of `shingle_size` lowercased words. A shorter text is one shingle."""
    words = WordSequence(pc.utf8_lower(texts.cast(pa.large_string())))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size, 0) + 1
    padded_offsets = lengths_to_offsets(shingle_counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.values()
    hashes = gram_hashes(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    run_starts = find_run_starts(hashes, lengths_to_row_indices(shingle_counts))
    return Bags(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Return one signature per text with the minimum dart rank in each coordinate. The rank identifies the dart."""
    lengths = np.diff(bags.offsets)
    total_weights = np.bincount(lengths_to_row_indices(lengths), bags.weights)
    signatures = np.full((len(lengths), num_hashes), np.inf)
    # This many darts fills every coordinate for about 7 in 8 texts. The rest retry with twice as many.
    pending = np.arange(len(lengths))
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        element_idx = concat_ranges(bags.offsets[pending], lengths[pending])
        text_idx = np.repeat(pending, lengths[pending])
        dart_element_idx, ranks, fingerprints = _generate_darts(
            bags.elements[element_idx],
            bags.weights[element_idx],
            num_darts / total_weights[text_idx],
        )
        coordinates = ((fingerprints & 0xFFFFFFFF) * num_hashes >> 32).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            text_idx[dart_element_idx] * num_hashes + coordinates,
            ranks,
        )
        pending = pending[np.isinf(signatures[pending]).any(axis=1)]
        num_darts = 2 * num_darts
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> pa.ListArray:
    """Split each signature into LSH bands of consecutive coordinates and return one hash per band."""
    num_texts, num_hashes = signatures.shape
    keys = (
        (mix64(signatures.view(np.uint64)) * odd_multipliers(num_hashes))
        .reshape(-1, num_hashes // num_bands)
        .sum(axis=1)
    )
    return to_list_array(keys.view(np.int64), np.arange(num_texts + 1) * num_bands)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint of each dart below its element's weight and rank limit.

    The weight axis is split into the regions 0-1, 1-2, 2-4, 4-8 and so on. Each region is split along the rank
    axis into unit-area cells, and a cell's hash determines the number and positions of its darts.
    """
    region_counts = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    element_idx = lengths_to_row_indices(region_counts)
    level = concat_ranges(0, region_counts)
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1)
    height = rank_limits[element_idx] * width
    fill_ratio = (weights[element_idx] - lower_bound) / width

    cell_counts = np.ceil(height).astype(np.int64)
    region_idx = lengths_to_row_indices(cell_counts)
    cell_row = concat_ranges(0, cell_counts)
    cell_hashes = mix64(
        mix64(elements[element_idx] + level.view(np.uint64))[region_idx]
        + cell_row.view(np.uint64) * GOLDEN_RATIO_64
    )

    draws = (cell_hashes >> 32).astype(np.uint32)
    dart_counts = np.zeros(len(cell_hashes), np.uint8)
    for bound in _POISSON_CDF:
        dart_counts += draws > bound
    cell_idx = lengths_to_row_indices(dart_counts)
    region_idx = region_idx[cell_idx]
    dart_hashes = mix64(
        cell_hashes[cell_idx]
        + concat_ranges(0, dart_counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    scaled_ranks = cell_row[cell_idx] + _hash_to_unit_interval(dart_hashes)
    fingerprints = mix64(dart_hashes)
    hits = np.flatnonzero(
        (scaled_ranks < height[region_idx])
        & (_hash_to_unit_interval(fingerprints) < fill_ratio[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        scaled_ranks[hits] / width[region_idx],
        fingerprints[hits],
    )


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
