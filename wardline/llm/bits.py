"""Bit vectors with constant-time rank queries, and wavelet trees built on them."""

from __future__ import annotations

import numpy as np


class BitVector:
    """A bit vector in 64-bit cells: the low half stores 32 bits, the high half the number of set bits before them."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def of(cls, flags: np.ndarray) -> BitVector:
        """Build a bit vector from fewer than 2**31 boolean flags."""
        padded = np.zeros((len(flags) // 32 + 1) * 32, bool)
        padded[: len(flags)] = flags
        words = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        popcounts = np.bitwise_count(words).astype(np.int64)
        return cls((np.cumsum(popcounts) - popcounts) << 32 | words)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self.cells.take(positions >> 5) >> (positions & 31) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        cells = self.cells.take(positions >> 5)
        return (cells >> 32) + np.bitwise_count(cells & ((1 << (positions & 31)) - 1))


class WaveletTree:
    """A sequence of integers below `alphabet_size`, stored as one bit vector per bit position.

    The nodes of a level are contiguous, with zero-bit nodes first (the wavelet matrix layout of Claude et al.,
    2015), so a batch of queries descends level by level without following pointers.
    """

    def __init__(self, values: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            is_set = (values >> shift & 1).astype(bool)
            self._levels.append(
                (shift, BitVector.of(is_set), len(values) - np.count_nonzero(is_set))
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def count_below(self, limits: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Count values below each limit at positions [ranges[0], ranges[1]). Limits must be below `alphabet_size`."""
        counts = np.zeros(len(limits), np.int64)
        for shift, bits, num_zeros in self._levels:
            ranks = bits.rank(ranges)
            limit_bits = limits >> shift & 1
            ranges = ranges - ranks
            counts += limit_bits * (ranges[1] - ranges[0])
            ranges += limit_bits * (num_zeros + ranks - ranges)
        return counts


class HuffmanWaveletTree:
    """A sequence of integers below `alphabet_size`, compressed to within one bit per symbol of its entropy.

    The path to a symbol's leaf is its Huffman code, so frequent symbols need fewer bits and fewer query steps. The
    layout matches `WaveletTree`. Codes are assigned so that the leaves of each level come last and can be
    truncated from the next level.
    """

    def __init__(self, values: np.ndarray, alphabet_size: int):
        counts = np.bincount(values, minlength=alphabet_size)
        self._occurs = counts > 0
        self._depths = huffman_code_lengths(counts)
        height = int(self._depths.max())
        self._codes = np.zeros(alphabet_size, np.min_scalar_type(-(2**height)))
        internal = np.zeros(1, self._codes.dtype)
        for level in range(height):
            nodes = np.concatenate([internal, internal | 1 << level])
            leaves = np.flatnonzero(self._depths == level + 1)
            internal, self._codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self._levels, codes = [], self._codes.take(values)
        for level, num_finished in enumerate(
            np.bincount(self._depths, counts)[1:].astype(np.int64)
        ):
            is_set = (codes >> level & 1).astype(bool)
            self._levels.append(
                (level, BitVector.of(is_set), len(codes) - np.count_nonzero(is_set))
            )
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])[
                : len(codes) - num_finished
            ]

    @property
    def nbytes(self) -> int:
        """The size of all levels in bytes, including their precomputed ranks."""
        return sum(bits.cells.nbytes for _, bits, _ in self._levels)

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus the start offset of its leaf."""
        depths = self._depths.take(symbols)
        order = np.argsort(depths, kind="stable")
        codes = self._codes.take(symbols.take(order))
        cursors = positions.take(order, axis=-1)
        for (level, bits, num_zeros), num_finished in zip(
            self._levels, np.cumsum(np.bincount(depths))[:-1].tolist()
        ):
            active = cursors[..., num_finished:]
            ranks = bits.rank(active)
            active -= ranks
            active += (codes[num_finished:] >> level & 1) * (num_zeros + ranks - active)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return cursors.take(inverse_order, axis=-1) * self._occurs.take(symbols)


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length, or 0 if it is absent or is the only symbol present.

    A new node weighs at least the sum of the two smallest weights, so all nodes up to that sum are paired in one step.
    """
    nodes = np.flatnonzero(counts)
    num_nodes = len(counts)
    merges = []
    weights = counts[nodes]
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], side="right") // 2
        parents = num_nodes + np.arange(num_pairs)
        num_nodes = num_nodes + num_pairs
        merges.append((nodes[: 2 * num_pairs], parents))
        nodes = np.concatenate([nodes[2 * num_pairs :], parents])
        weights = np.concatenate(
            [
                weights[2 * num_pairs :],
                weights[: 2 * num_pairs : 2] + weights[1 : 2 * num_pairs : 2],
            ]
        )

    depths = np.zeros(num_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return depths[: len(counts)]
