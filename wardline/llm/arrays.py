"""Helpers for ragged arrays, stored as flat numpy arrays of values and row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_true_runs_by_row(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `find_true_runs`, but split runs at row boundaries and also return the offsets of each row's runs."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges and merge those that overlap. Ranges that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask that is true inside the ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges into an Arrow binary array."""
    boundaries = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    if (boundaries[1:] >= boundaries[:-1]).all():
        return to_binary_array(data, boundaries).take(np.arange(0, 2 * len(starts), 2))
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of numeric lists, treating null lists as empty. Inverse of `to_list_array`."""
    return array.flatten().to_numpy(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def bounded_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `max_values` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(find_row_indices(offsets, offsets[start] + max_values))
        )
        yield slice(start, end)
        start = end


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into slices by byte size, using `bounded_slices`."""
    return bounded_slices(flatten(texts)[1], max_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine small batches so that all but the last have at least `min_bytes`. Never yields an empty batch."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            combined = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named numeric columns of a batch as numpy arrays."""
    return [batch.column(name).to_numpy() for name in names]
