"""An FM-index (Ferragina and Manzini, 2000) over one shard's passages that tracks the owner of each passage."""

from __future__ import annotations

import numpy as np

from wardline.llm.arrays import lengths_to_offsets
from wardline.llm.bits import HuffmanWaveletTree, WaveletTree
from wardline.llm.suffix_array import build_suffix_array


class FmIndex:
    """Wavelet trees of the Burrows-Wheeler transform (BWT) and suffix owners. Text and suffix array are discarded.

    The BWT tree is Huffman-shaped for compression. The owner tree is balanced to support ordered comparisons.
    `symbols` must be less than `alphabet_size`, and `owners` (one per passage) less than `num_owners`.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet_size: int,
        num_owners: int,
    ):
        # Terminate each passage with the sentinel 0. It is never queried, so matches cannot cross passage boundaries.
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = build_suffix_array(text)
        self._size = len(text)
        self._transform = HuffmanWaveletTree(text[suffix_array - 1], alphabet_size + 1)
        self._owners = WaveletTree(
            np.repeat(owners.astype(np.int32), np.diff(offsets) + 1)[suffix_array],
            num_owners,
        )
        bucket_starts = lengths_to_offsets(
            np.bincount(text, minlength=alphabet_size + 1)
        )[:-1]
        leaf_starts = self._transform.descend(
            np.arange(alphabet_size + 1), np.zeros(alphabet_size + 1, np.int64)
        )
        self._leaf_to_suffix = bucket_starts - leaf_starts

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owners: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find maximal query intervals of at least `min_length` symbols that occur in an earlier owner's passages.

        Each query is a [start, end) range of `symbols`, and the search is vectorized across queries. Backward
        search from a position gives its matching statistic: the length of the longest match ending there. Any
        further interval must extend to the symbol where the search failed, so the next search starts from the
        last possible end of such an interval.
        """
        matches = [np.zeros((2, 0), np.int64)]
        queries = np.flatnonzero(ends - starts >= min_length)
        end = pos = ends[queries]
        suffix_ranges = np.repeat([[0], [self._size]], len(queries), axis=1)
        while len(queries):
            suffix_ranges, extended = self._extend(
                suffix_ranges, symbols[pos - 1] + 1, owners[queries]
            )
            pos = pos - extended
            exhausted = pos == starts[queries]
            ended = exhausted | ~extended
            long_enough = end - pos >= min_length
            matches.append(np.stack([pos, end])[:, ended & long_enough])
            end = np.where(ended, np.minimum(end, pos + min_length) - 1, end)
            pos = np.where(ended, end, pos)
            suffix_ranges[:, ended] = [[0], [self._size]]
            active = np.flatnonzero(~exhausted & (end - starts[queries] >= min_length))
            queries = queries[active]
            end = end[active]
            pos = pos[active]
            suffix_ranges = suffix_ranges.take(active, axis=1)
        match_starts, match_ends = np.concatenate(matches, axis=1)
        return match_starts, match_ends

    def _extend(
        self, suffix_ranges: np.ndarray, symbols: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, returning the new suffix ranges and whether each has an earlier owner."""
        new_ranges = (
            self._transform.descend(symbols, suffix_ranges)
            + self._leaf_to_suffix[symbols]
        )
        count = new_ranges[1] - new_ranges[0]
        matched = count > 0
        # A range that did not shrink still includes the earlier owner, so it needs no recheck.
        to_recheck = np.flatnonzero(
            matched & (count < suffix_ranges[1] - suffix_ranges[0])
        )
        matched[to_recheck] = (
            self._owners.count_below(
                owners[to_recheck], new_ranges.take(to_recheck, axis=1)
            )
            > 0
        )
        return new_ranges, matched
