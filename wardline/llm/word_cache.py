"""Per-worker cache of tokenized words, and tokenizer path resolution."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import to_binary_array, flatten, to_list_array
from wardline.llm.hashing import hash_spans

# Limit the batch size because encoding needs about 30 times as much memory as the input text.
TEXT_BYTES_PER_BATCH = 2**21


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache of token IDs by word, cleared when it exceeds `max_bytes`."""

    def __init__(
        self, tokenize: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 * 2**20
    ):
        self._tokenize = tokenize
        self._max_bytes = max_bytes
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token IDs. `split_mask` flags bytes before which a split leaves the tokens unchanged."""
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._sorted_hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        data, offsets = flatten(unique_words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._sorted_hashes, hashes[order])
        cache_rows = np.zeros(len(order), np.int32)
        is_hit = slots < len(self._rows)
        cache_rows[order[is_hit]] = self._rows[slots[is_hit]]
        is_hit[is_hit] = pc.equal(
            self._words.take(cache_rows[order[is_hit]]),
            unique_words.take(order[is_hit]),
        )

        if len(misses := order[~is_hit]):
            cache_rows[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._tokenize(unique_words.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, unique_words.take(misses)])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, slots[~is_hit], hashes[misses]
            )
            self._rows = np.insert(self._rows, slots[~is_hit], cache_rows[misses])
        return self._ids.take(cache_rows)
