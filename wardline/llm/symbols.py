"""Represent a block of texts as a single sequence of symbols, either bytes or words."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import (
    to_binary_array,
    extract_byte_ranges,
    ranges_to_mask,
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from wardline.llm.hashing import hash_spans, split_words


class SymbolSequence(ABC):
    """Concatenated symbols of several texts, delimited by `offsets`. Windows are identified by start position."""

    offsets: np.ndarray

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def fitting(self, window_size: int) -> np.ndarray:
        """Return a mask of the start positions whose window fits within a single text."""
        starts = self.offsets[:-1]
        return ranges_to_mask(
            starts, np.maximum(self.offsets[1:] - (window_size - 1), starts), len(self)
        )

    @abstractmethod
    def values(self) -> np.ndarray:
        """Return an unsigned integer per symbol. Equal symbols have the same value across all blocks."""

    @abstractmethod
    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each symbol range. Ranges must be non-empty and must not cross text boundaries."""

    @abstractmethod
    def remainder(self, keep_mask: np.ndarray, output_offsets: np.ndarray) -> pa.Array:
        """Rebuild the texts from the symbols selected by `keep_mask`."""


class ByteSequence(SymbolSequence):
    """A sequence with one symbol per byte."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten(texts)

    def values(self) -> np.ndarray:
        return self.data

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return extract_byte_ranges(self.data, starts, ends)

    def remainder(self, keep_mask: np.ndarray, output_offsets: np.ndarray) -> pa.Array:
        return to_binary_array(self.data[keep_mask], output_offsets)


class WordSequence(SymbolSequence):
    """A sequence of words split on ASCII whitespace. `remainder` joins the retained words with single spaces."""

    def __init__(self, texts: pa.Array):
        self._data, text_offsets = flatten(texts)
        self._starts, self._ends, self.offsets = split_words(self._data, text_offsets)

    def values(self) -> np.ndarray:
        return hash_spans(self._data, self._starts, self._ends)

    def numbered(self, mask: np.ndarray) -> tuple[np.ndarray, int]:
        """Dictionary-encode the selected words. Return the word ids (0 if unselected) and the vocabulary size."""
        encoded = extract_byte_ranges(
            self._data, self._starts[mask], self._ends[mask]
        ).dictionary_encode()
        word_ids = np.zeros(len(self), np.int32)
        word_ids[mask] = encoded.indices.to_numpy()
        return word_ids, len(encoded.dictionary)

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return extract_byte_ranges(
            self._data, self._starts[starts], self._ends[ends - 1]
        )

    def remainder(self, keep_mask: np.ndarray, output_offsets: np.ndarray) -> pa.Array:
        words = extract_byte_ranges(
            self._data, self._starts[keep_mask], self._ends[keep_mask]
        )
        return pc.binary_join(
            to_list_array(words, output_offsets), pa.scalar(b" ", pa.large_binary())
        )


def split_ranges_with_overlap(
    starts: np.ndarray, ends: np.ndarray, window_size: int, max_windows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges so each window is in exactly one chunk. Return each chunk's source range index, start and end."""
    chunk_counts = np.maximum((ends - starts - window_size) // max_windows + 1, 0)
    range_indices = lengths_to_row_indices(chunk_counts)
    chunk_starts = starts[range_indices] + concat_ranges(0, chunk_counts) * max_windows
    return (
        range_indices,
        chunk_starts,
        np.minimum(chunk_starts + max_windows + window_size - 1, ends[range_indices]),
    )


def deduplicate_texts(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the lowest-id row per distinct text, in id order, and each row's position in that list."""
    order = np.argsort(doc_ids, kind="stable")
    text_ids = texts.take(order).dictionary_encode().indices.to_numpy()
    inverse_indices = np.empty(len(doc_ids), np.int64)
    inverse_indices[order] = text_ids
    return order[np.unique(text_ids, return_index=True)[1]], inverse_indices


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows."""
    lengths = offsets[row_indices + 1] - offsets[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )
