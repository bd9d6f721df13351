"""Encode text as token ids from a `tokenizers` definition, with a cache to tokenize each distinct word once."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardline.llm.arrays import (
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from wardline.llm.word_cache import WordCache

# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 64


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE pre-tokenizes text with a fixed regex and merges only within each piece. Texts are split at
    guaranteed pre-tokenizer boundaries, and the words are looked up in a cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def vocabulary_size(self) -> int:
        """Return the largest token id plus one."""
        return max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if self._unsafe_bytes is None:
            return self._by_library(texts)
        data, offsets = flatten(texts)
        split_mask = self._opens_word(data, offsets)
        after_letter = (data[:-1] | 0x20) - ord("a") < 26
        split_mask[1:] |= after_letter & self._byte_table(
            string.punctuation.encode()
        ).take(data[1:])
        return self._cache.encode(data, offsets, split_mask)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _unsafe_bytes(self) -> frozenset[int] | None:
        """Bytes where an adjacent split could break added-token matching, or None if no split is known to be safe."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        pipeline = (
            config["normalizer"],
            pre_tokenizer.get("type"),
            model.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        unsupported_options = [
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            *(
                token["content"].split() != [token["content"]]
                or not token["content"].isascii()
                for token in added_tokens
            ),
        ]
        if pipeline != (None, "ByteLevel", "BPE", True) or any(unsupported_options):
            return None
        contents = [token["content"] for token in added_tokens]
        return frozenset(
            map(
                ord,
                {text[0] for text in contents}
                | set("".join(contents)) & set(string.punctuation),
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens encode each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _byte_table(self, values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(set(values) - self._unsafe_bytes))

    def _opens_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds followed by a safe, non-whitespace byte in the same text."""
        word_start_table = self._byte_table(
            bytes(
                byte
                for byte in range(0x21, 0x100)
                if byte not in _WHITESPACE_LEAD_BYTES
            )
        )
        can_start_word = np.append(word_start_table.take(data), False)
        can_start_word[offsets] = False
        return ((data == 0x20) | (data == 0x0A)) & can_start_word[1:]

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.array(list(map(len, ids)))),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to amortize per-call overhead, then split the ids by each word's byte length."""
        data, offsets = flatten(words)
        joins_previous = self._opens_word(data, offsets)[offsets[:-1]]
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = flatten_list_array(
            self._by_library(
                to_binary_array(data, offsets[np.append(~joins_previous, True)])
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
