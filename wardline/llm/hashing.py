"""Vectorized 64-bit hashing of words and n-grams. Hashes are deterministic across processes."""

from __future__ import annotations

import numpy as np
import xxhash

from wardline.llm.arrays import find_true_runs_by_row

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers for combining hashes."""
    return mix64(np.arange(count, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, plus `padding` extra offsets. The data is zero-padded."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace, returning word starts, word ends and per-text word offsets."""
    return find_true_runs_by_row(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range. Short ranges are hashed in vectorized steps of eight bytes."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _FIRST
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = mix64(
            hashes[active]
            ^ (
                blocks[starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        active = active[remaining > 8]
    hashes[active] = [
        xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]]) for span in active
    ]
    return hashes


def gram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the last symbol."""
    hashes = np.concatenate(
        [symbols, np.zeros(ngram_size - 1, np.uint64)], dtype=np.uint64
    )
    for step, multiplier in zip(_doubling_steps(ngram_size), odd_multipliers(64)):
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position. Windows are truncated at the end of the array."""
    minima = np.concatenate(
        [values, np.full(window_size - 1, np.iinfo(values.dtype).max, values.dtype)]
    )
    for step in _doubling_steps(window_size):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima


def _doubling_steps(window_size: int) -> list[int]:
    """Return the offset between the two windows merged at each doubling step, from width 1 up to `window_size`."""
    return [
        min(2**level, window_size - 2**level)
        for level in range((window_size - 1).bit_length())
    ]
