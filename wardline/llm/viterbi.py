"""Batched subword segmentation using Viterbi search.

A unigram vocabulary scores pieces by log probability, and the segmentation with the highest total is selected. A BPE
vocabulary scores them by merge rank, so maximizing the total does not reproduce the tokenization its models were
trained on. However, a sequence is the BPE output if and only if every adjacent pair is unchanged when re-encoded in
isolation (Berglund and van der Merwe, 2023). Restricted to those transitions, the same search reproduces BPE.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np

from wardline.llm.arrays import lengths_to_offsets
from wardline.llm.hashing import GOLDEN_RATIO_64, mix64

# Longer words are too rare to fill a batch, so they are segmented individually.
_MAX_BATCHED_WORD_LENGTH = 48
_WORDS_PER_BATCH = 2**13
_DIRECTORY_BITS = 18
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Segmenter:
    """Viterbi segmenter. Piece IDs follow the order of `scores`; `unknown` marks one out-of-vocabulary character."""

    def __init__(self, scores: Mapping[str, float], follow_merges: bool):
        self.unknown = len(scores)
        self._absent = self.unknown + 1
        self._pieces = list(scores)
        self._follow_merges = follow_merges
        self._numbers = {piece: piece_id for piece_id, piece in enumerate(scores)}
        self._lengths = np.array([*map(len, scores), 1, 0])
        self._longest = int(self._lengths.max())
        self._merge_scores = np.array([*scores.values(), -math.inf, -math.inf])
        self._scores = self._merge_scores.copy()
        self._scores[self.unknown] = min(scores.values()) - _UNKNOWN_PENALTY

        keys = self._piece_keys()
        order = np.argsort(keys)
        self._sorted_keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._sorted_numbers = np.append(order, self._absent)
        prefixes = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._sorted_keys, prefixes).astype(np.int32)
        if follow_merges:
            self._record_merges(keys)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character position, or -1 where no piece ends."""
        piece_ids_by_end = np.empty(len(code_points), np.int64)
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            starts = offsets[:-1][lengths == length]
            for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
                positions = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + _WORDS_PER_BATCH]
                )
                if length <= _MAX_BATCHED_WORD_LENGTH:
                    piece_ids_by_end[positions] = self._search_together(
                        code_points[positions]
                    )
                else:
                    piece_ids_by_end[positions.T] = [
                        self._search_alone("".join(map(chr, word)))
                        for word in code_points[positions.T]
                    ]
        return piece_ids_by_end

    def _piece_keys(self) -> np.ndarray:
        """Compute a polynomial hash of each piece, so a concatenation's hash can be derived from those of its parts."""
        lengths = self._lengths[: self.unknown]
        char_hashes = mix64(to_code_points("".join(self._pieces)).astype(np.uint64))
        starts = lengths_to_offsets(lengths)[:-1]
        keys = np.zeros(len(lengths), np.uint64)
        for position in range(self._longest):
            active = lengths > position
            keys[active] = (
                keys[active] * GOLDEN_RATIO_64 + char_hashes[starts[active] + position]
            )
        return keys

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece IDs by hash, probing the sorted keys linearly from the slot given by the hash prefix index."""
        flat_hashes = hashes.ravel()
        slots = self._directory.take(
            (flat_hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        )
        pending = np.flatnonzero(self._sorted_keys.take(slots) < flat_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._sorted_keys[slots[pending]] < flat_hashes[pending]]
        piece_ids = np.where(
            self._sorted_keys.take(slots) == flat_hashes,
            self._sorted_numbers.take(slots),
            self._absent,
        )
        return piece_ids.reshape(hashes.shape)

    def _search_together(self, code_points: np.ndarray) -> np.ndarray:
        """Run a vectorized Viterbi search over equal-length words, one per column of `code_points`."""
        length, num_words = code_points.shape
        word_indices = np.arange(num_words)
        char_hashes = mix64(code_points.astype(np.uint64))
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self._absent)
        substring_hashes = np.zeros((length, num_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            substring_hashes[starts] = (
                substring_hashes[starts] * GOLDEN_RATIO_64 + char_hashes[end - 1]
            )
            piece_ids = self._find(substring_hashes[starts])
            piece_ids[-1] = np.minimum(piece_ids[-1], self.unknown)
            path_scores = best_scores[starts] + self._scores.take(piece_ids)
            if self._follow_merges:
                edges = np.flatnonzero(
                    (piece_ids < self.unknown) & (backpointers[starts] < self.unknown)
                )
                path_scores.put(
                    edges[
                        self._would_merge(
                            backpointers[starts].take(edges), piece_ids.take(edges)
                        )
                    ],
                    -math.inf,
                )
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_rows, word_indices],
                piece_ids[best_rows, word_indices],
            )

        piece_ids_by_end = np.full((length, num_words), -1)
        end = np.full(num_words, length)
        while len(word_indices):
            piece_ids_by_end[end - 1, word_indices] = piece_ids = backpointers[
                end, word_indices
            ]
            end = end - self._lengths[piece_ids]
            word_indices = word_indices[end > 0]
            end = end[end > 0]
        return piece_ids_by_end

    def _search_alone(self, word: str) -> list[int]:
        @lru_cache(maxsize=2**16)
        def is_valid_transition(left_id: int, right_id: int) -> bool:
            if not self._follow_merges or max(left_id, right_id) >= self.unknown:
                return True
            pair = [self._pieces[left_id], self._pieces[right_id]]
            return list(self._merges("".join(pair)))[-1][0] == pair

        best_scores, backpointers = [0.0], [self._absent]
        for end in range(1, len(word) + 1):
            candidates = []
            for start in range(max(end - self._longest, 0), end):
                piece_id = self._numbers.get(
                    word[start:end], self.unknown if start == end - 1 else None
                )
                if piece_id is not None and is_valid_transition(
                    backpointers[start], piece_id
                ):
                    candidates.append(
                        (
                            best_scores[start] + self._scores.item(piece_id),
                            -start,
                            piece_id,
                        )
                    )
            path_score, _, piece_id = max(candidates)
            best_scores.append(path_score)
            backpointers.append(piece_id)

        piece_ids_by_end = [-1] * len(word)
        end = len(word)
        while end:
            piece_ids_by_end[end - 1] = backpointers[end]
            end -= self._lengths.item(backpointers[end])
        return piece_ids_by_end

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield each BPE state of a short text with the score of its next merge, or -inf for the final state."""
        parts, get_score, get_piece_id = (
            list(text),
            self._merge_scores.item,
            self._numbers.get,
        )
        while True:
            scores = [
                get_score(get_piece_id(left + right, self._absent))
                for left, right in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-math.inf)
            yield parts, best_score
            if best_score == -math.inf:
                return
            position = scores.index(best_score)
            parts = [
                *parts[:position],
                parts[position] + parts[position + 1],
                *parts[position + 2 :],
            ]

    def _record_merges(self, keys: np.ndarray) -> None:
        """Precompute the first part, last part and next merge score for every state in each piece's merge history."""
        states, state_counts = [], []
        for piece_id, piece in enumerate(self._pieces):
            history = list(self._merges(piece))
            states += [
                (self._numbers[parts[0]], self._numbers[parts[-1]], score)
                for parts, score in history
            ]
            state_counts.append(len(history))
            if len(history) < len(piece):
                self._scores[piece_id] = -math.inf
        first_ids, last_ids, self._next_merge = map(np.array, zip(*states))
        self._initial_state = lengths_to_offsets(np.array(state_counts))
        self._first_key, self._last_key = keys[first_ids], keys[last_ids]
        self._first_shift = GOLDEN_RATIO_64 ** self._lengths[first_ids].astype(
            np.uint64
        )

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across the boundary of each pair of adjacent pieces while building them."""
        merged = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        left = self._initial_state[left]
        right = self._initial_state[right]
        while len(pair_indices):
            left_scores = self._next_merge[left]
            right_scores = self._next_merge[right]
            boundary_hashes = (
                self._last_key[left] * self._first_shift[right] + self._first_key[right]
            )
            boundary_scores = self._merge_scores[self._find(boundary_hashes)]
            # Break score ties in favour of the leftmost merge.
            merged[pair_indices] = crosses_boundary = (
                boundary_scores > left_scores
            ) & (boundary_scores >= right_scores)
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_scores, right_scores) > -math.inf)
            )
            advance_left = (left_scores >= right_scores)[active]
            pair_indices = pair_indices[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return merged
