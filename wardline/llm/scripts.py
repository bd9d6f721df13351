"""Split text into words by Unicode script and extract character n-gram features."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from wardline.llm.arrays import extract_byte_ranges, flatten, lengths_to_offsets
from wardline.llm.hashing import GOLDEN_RATIO_64

# Unicode scripts with their own code. Letters from all other scripts share one fallback code.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil Telugu Thai Tibetan"
).split()
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
NUM_SCRIPT_CODES = _OTHER_SCRIPT + 1 + len(SCRIPTS)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS


@cache
def script_table() -> np.ndarray:
    """Build a lookup table from code point to script code using the Unicode database."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = [
        r"\p{M}+",
        r"\p{L}+",
        *(rf"(?V1)[\p{{L}}&&\p{{Script={name}}}]+" for name in SCRIPTS),
    ]
    table = np.full(len(characters), _NO_LETTER, np.uint8)
    for code, pattern in enumerate(patterns, start=_MARK):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = code
    return table


class ScriptWords:
    """Runs of same-script letters in a block of UTF-8 texts. Combining marks attach to the preceding letter.

    `starts`, `ends` and `text_starts` are character offsets from the start of the block. `offsets` holds the index
    of each text's first word, and `numbers` holds each word's index in the block's dictionary of distinct words.
    """

    def __init__(self, texts: pa.Array, script_lookup: np.ndarray):
        lowercased = pc.utf8_lower(texts.cast(pa.large_string()))
        self.text_starts = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        code_points = np.frombuffer(
            str(flatten(lowercased)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        scripts = np.append(script_lookup[code_points], np.uint8(_NO_LETTER))
        self._attach_marks(scripts)

        is_boundary = np.append(True, scripts[1:] != scripts[:-1])
        is_boundary[self.text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(scripts[boundaries] != _NO_LETTER)
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        self.scripts, self.offsets = scripts[self.starts], np.searchsorted(
            self.starts, self.text_starts
        )
        encoded = extract_byte_ranges(
            code_points.view(np.uint8), 4 * self.starts, 4 * self.ends
        ).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct words' hashed n-grams and per-word offsets for each n up to `MAX_NGRAM_LENGTH`.

        Each word is padded with a space on both sides. N-grams that overrun the padded word map to feature 0.
        """
        data, offsets = flatten(self._distinct)
        lengths = np.diff(offsets) // 4 + 2
        padded = np.insert(
            data.view("<u4"), np.repeat(offsets // 4, 2)[1:-1], ord(" ")
        ).astype(np.uint64)
        offsets = lengths_to_offsets(lengths)
        hashes = np.zeros(len(padded), np.uint64)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes += np.roll(padded, -shift)
            hashes *= GOLDEN_RATIO_64
            features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            features[(offsets[1:, None] - 1 - np.arange(shift)).ravel()] = 0
            yield features, offsets

    def _attach_marks(self, scripts: np.ndarray) -> None:
        scripts[self.text_starts[scripts[self.text_starts] == _MARK]] = _NO_LETTER
        mark_positions = np.flatnonzero(scripts == _MARK)
        run_starts = np.where(
            np.diff(mark_positions, prepend=-1) > 1, mark_positions, 0
        )
        scripts[mark_positions] = scripts[np.maximum.accumulate(run_starts) - 1]
