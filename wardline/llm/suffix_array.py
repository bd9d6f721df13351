"""Build suffix arrays and longest common prefix (LCP) arrays for one shard of text."""

from __future__ import annotations

import numpy as np

from wardline.llm.hashing import sliding_uint64

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1
_LANE_LENGTH = 32


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return all suffix positions in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by as many symbols as fit in a sort key. Each pass then sorts only the groups
    that still contain ties, by the rank of the suffix `depth` symbols later, and doubles `depth`.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols, not {size}.")
    position_bits = size.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = (63 - position_bits) // symbol_bits
    padded = np.zeros(size + depth, np.int64)
    keys = np.zeros(size, np.int64)
    padded[:size] = symbols
    padded[:size] += 1
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys <<= position_bits
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & (2**position_bits - 1)
        keys >>= position_bits
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes].astype(np.int64) << position_bits | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, capped at `limit` bytes (Kasai et al., 2001).

    The LCP drops by at most one from one text position to the next, so each comparison resumes from that length.
    The text is split into lanes to vectorise this step. `suffix_array` may be sparse; the comparison restarts
    from zero wherever a suffix or its predecessor is followed in the text by an omitted suffix.
    """
    size = len(data)
    uint64_windows = sliding_uint64(data, padding=limit)
    is_indexed = np.zeros(size + 2, bool)
    rank_by_position = np.empty(size, np.int32)
    is_indexed[suffix_array], rank_by_position[suffix_array] = True, np.arange(
        len(suffix_array)
    )
    starts = np.flatnonzero(is_indexed)
    ranks = rank_by_position.take(starts)
    predecessors = np.append(size, suffix_array).take(ranks)
    lcp = np.empty(len(suffix_array), np.int32)
    lane_lcp = np.zeros(len(suffix_array) // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, len(suffix_array))):
        current = starts[step::_LANE_LENGTH].copy()
        previous = predecessors[step::_LANE_LENGTH].copy()
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        lane_lcp = np.maximum(lane_lcp[: len(current)] - 1, 0)
        active_lanes = np.arange(len(current))
        while len(active_lanes):
            matched = lane_lcp[active_lanes]
            diff_bits = (
                uint64_windows[current[active_lanes] + matched]
                ^ uint64_windows[previous[active_lanes] + matched]
            )
            lane_lcp[active_lanes] = matched = matched + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active_lanes = active_lanes.compress(
                (diff_bits == 0) & (matched < max_lcp[active_lanes])
            )
        lcp[ranks[step::_LANE_LENGTH]] = lane_lcp = np.minimum(lane_lcp, max_lcp)
        lane_lcp *= is_indexed.take(current + 1) & is_indexed.take(previous + 1)
    return lcp
