"""A small byte-level convolutional network for binary text classification, implemented in NumPy.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution and max pooling.
The pooled activations are averaged over the chunks and combined with the text length to predict one probability.
Pooling per chunk also lets the network detect repetition: a chunk of one repeated word activates few filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.arrays import (
    flatten,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)

CHUNK_BYTES = 256
FILTER_BYTES = 6
NUM_FILTERS = 32
EMBEDDING_DIM = 8
# Chunks overlap enough that every filter-sized window is fully contained in at least one chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PAD_SYMBOL = 256
_CHUNKS_PER_BATCH = 8


class Chunks(NamedTuple):
    """A batch of chunked texts: one row of symbols per chunk, plus each text's chunk count and size in bytes."""

    symbols: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_chunks: int | None = None) -> Chunks:
        """Split each text into evenly spaced chunks that cover it, optionally capped at `max_chunks` for training."""
        data, offsets = flatten(texts)
        sizes = np.diff(offsets)
        last_start = np.maximum(sizes - CHUNK_BYTES, 0)
        counts = np.clip(-(-last_start // _STRIDE) + 1, 1, max_chunks)
        text_idx = lengths_to_row_indices(counts)
        starts = (
            offsets[text_idx]
            + concat_ranges(0, counts)
            * last_start[text_idx]
            // np.maximum(counts - 1, 1)[text_idx]
        )
        symbols = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
            starts
        ].astype(np.int16)
        symbols[np.arange(CHUNK_BYTES) >= sizes[text_idx, None]] = _PAD_SYMBOL
        return cls(symbols, counts, sizes)

    def of_texts(self, text_indices: np.ndarray) -> Chunks:
        """Select the chunks of the texts at the given indices."""
        chunk_indices = concat_ranges(
            lengths_to_offsets(self.counts)[text_indices], self.counts[text_indices]
        )
        return Chunks(
            self.symbols[chunk_indices],
            self.counts[text_indices],
            self.sizes[text_indices],
        )


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN. `head` holds a weight per mean filter activation, then the log-length weight and the bias."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray

    @classmethod
    def fit(
        cls, examples: Chunks, labels: np.ndarray, steps: int, seed: int = 0
    ) -> ByteConvNet:
        """Train with Adam on class-balanced batches, then correct the output bias for the class prior.

        If either class has no examples, the model always predicts the smoothed positive rate (0.5 with no data).
        """
        rng = np.random.default_rng(seed)
        model = cls(
            rng.normal(0, 0.5, (_PAD_SYMBOL + 1, EMBEDDING_DIM)).astype(np.float32),
            rng.normal(0, 0.15, (NUM_FILTERS, FILTER_BYTES * EMBEDDING_DIM)).astype(
                np.float32
            ),
            np.zeros(NUM_FILTERS, np.float32),
            np.zeros(NUM_FILTERS + 2, np.float32),
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, class_indices)):
            optimizer = _Adam(list(vars(model).values()))
            for step in range(steps):
                batch = np.concatenate(
                    [rng.choice(indices, 16) for indices in class_indices]
                )
                optimizer.step(
                    model.gradients(examples.of_texts(batch), labels[batch]),
                    0.02 * (1 - step / steps),
                )
        model.head[-1] += np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return _sigmoid(
            self._features(self._pooled(chunks.symbols)[0], chunks) @ self.head
        )

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean log loss gradient for each parameter. It flows only through the max-pooled positions."""
        activations, max_positions = self._pooled(chunks.symbols)
        features = self._features(activations, chunks)
        grad_logits = (_sigmoid(features @ self.head) - labels) / len(labels)
        grad_pooled = (
            np.repeat(grad_logits / chunks.counts, chunks.counts)[:, None]
            * self.head[:NUM_FILTERS]
            * (activations > 0)
        )

        windows = sliding_window_view(chunks.symbols, FILTER_BYTES, axis=1)[
            np.arange(len(max_positions))[:, None], max_positions
        ]
        inputs = self.embedding.take(windows, axis=0).reshape(
            len(max_positions), NUM_FILTERS, -1
        )
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        grad_embedding = [
            np.bincount(windows.ravel(), column, len(self.embedding))
            for column in grad_inputs.T
        ]
        grad_filters = np.einsum("cf,cfi->fi", grad_pooled, inputs)
        return [
            np.column_stack(grad_embedding),
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ features,
        ]

    def _pooled(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its position for each chunk and filter."""
        max_values = np.empty((len(symbols), NUM_FILTERS, 1), np.float32)
        max_positions = np.empty(max_values.shape, np.int64)
        for start in range(0, len(symbols), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            embedded = np.ascontiguousarray(
                self.embedding.take(symbols[batch], axis=0).swapaxes(1, 2)
            )
            shifted = sliding_window_view(embedded, _STRIDE, axis=2).swapaxes(1, 2)
            conv_output = self.filters @ shifted.reshape(
                -1, FILTER_BYTES * EMBEDDING_DIM, _STRIDE
            )
            max_positions[batch] = conv_output.argmax(axis=2, keepdims=True)
            max_values[batch] = np.take_along_axis(
                conv_output, max_positions[batch], axis=2
            )
        return (
            np.maximum(max_values[:, :, 0] + self.filter_bias, 0),
            max_positions[:, :, 0],
        )

    @staticmethod
    def _features(activations: np.ndarray, chunks: Chunks) -> np.ndarray:
        sums = np.add.reduceat(
            activations, lengths_to_offsets(chunks.counts)[:-1], dtype=np.float64
        )
        log_length = np.log((chunks.sizes + 1) / (4 * CHUNK_BYTES))
        return np.column_stack(
            [
                sums / chunks.counts[:, None],
                np.minimum(log_length, 0),
                np.ones(len(log_length)),
            ]
        )


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(self._state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * (exp_avg / (1 - 0.9**self._steps))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
