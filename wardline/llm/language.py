"""Language identification for documents and for spans within mixed-language documents.

A word's script determines its candidate languages, each of which scores the word by its character n-grams.
Viterbi decoding then labels all words of a text jointly, with a penalty for every language switch.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    byte_slices,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    find_run_starts,
    to_struct_array,
)
from wardline.llm.frames import utf8_bytes, with_derived_columns
from wardline.llm.scripts import (
    NUM_FEATURES,
    MAX_NGRAM_LENGTH,
    NUM_SCRIPT_CODES,
    ScriptWords,
    script_table,
)
from wardline.llm.workers import prepare_workers, make_text_udf
from wardline.sources.files import SharedPath

UNDETERMINED = "und"
# The model takes 1 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight for smoothing an n-gram's probability toward its mean over all languages.
_SMOOTHING = 0.01
_BLOCK_BYTES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` has shape (n-gram features, languages) and `candidates` (scripts, languages)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray
    script_table: np.ndarray

    def label(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Predict the `language`, `score` and `spans` of each UTF-8 text."""
        words = ScriptWords(texts, self.script_table)
        word_labels = viterbi_decode(self._word_scores(words), words.offsets, penalty)
        text_idx = lengths_to_row_indices(np.diff(words.offsets))
        letter_counts = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(
            letter_counts.reshape(-1),
            text_idx * len(self.languages) + word_labels,
            words.ends - words.starts,
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])

        run_starts = find_run_starts(text_idx, word_labels)
        text_starts = words.text_starts[text_idx[run_starts]]
        spans = to_struct_array(
            start=(words.starts[run_starts] - text_starts).astype(np.int32),
            end=(np.maximum.reduceat(words.ends, run_starts) - text_starts).astype(
                np.int32
            ),
            lang=lang_codes.take(word_labels[run_starts]),
        )
        return to_struct_array(
            language=lang_codes.take(
                np.where(
                    letter_counts.any(axis=1),
                    letter_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            score=letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1),
            spans=to_list_array(spans, np.searchsorted(run_starts, words.offsets)),
        )

    def _word_scores(self, words: ScriptWords) -> np.ndarray:
        vocab_scores = sum(
            np.add.reduceat(self.weights.take(ngrams, 0), offsets[:-1])
            for ngrams, offsets in words.grams()
        )
        script_mask = np.where(self.candidates, np.float32(0), np.float32(-np.inf))
        return vocab_scores.take(words.numbers, axis=0) + script_mask.take(
            words.scripts, axis=0
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram and script counts over the full `text` of every row with a non-null `lang`.

    Counts are pre-aggregated per task, so a dominant language does not skew the shuffle. Duplicate rows are
    counted each time. With no labelled rows, the model predicts only `und`.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), utf8_bytes().alias("text")
    ).dropna()
    languages = sorted(
        row[0]
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell {MAX_LANGUAGES} languages apart at most.")
    broadcast_scripts = docs.sparkSession.sparkContext.broadcast(script_table())

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in byte_slices(texts, _BLOCK_BYTES):
                    totals[languages.index(language.as_py())] += _count_features(
                        ScriptWords(texts[rows], broadcast_scripts.value)
                    )
        for lang_idx, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": feature_ids * len(languages) + lang_idx,
                    "count": counts[feature_ids].astype(np.int64),
                }
            )

    sparse_counts = (
        labelled.mapInArrow(count_partition_features, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros((NUM_FEATURES + NUM_SCRIPT_CODES, max(len(languages), 1)))
    counts.put(sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy())
    return _build_model(
        tuple(languages or [UNDETERMINED]), counts[:NUM_FEATURES], counts[NUM_FEATURES:]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` columns, based only on each row's full text.

    `lang_spans` holds single-language spans as zero-based character ranges with exclusive ends. `lang_pred` is the
    language with the most letters, with ties broken alphabetically, and `score` is its fraction of the letters.
    `switch_penalty` is the log-likelihood gain required to switch languages.

    Texts that are null or have no letters get `und`, with score 0 and no spans. Words in a script not associated
    with any language inherit the surrounding language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        "language string, score double, spans array<struct<start: int, end: int, lang: string>>",
        4 * _BLOCK_BYTES // max(len(model.languages), 4),
    )
    return with_derived_columns(
        docs,
        predict_udf(utf8_bytes()),
        lambda result: {
            "lang_pred": result["language"],
            "score": result["score"],
            "lang_spans": result["spans"],
        },
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new NumPy `.npz` file for reuse on unlabelled corpora."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **vars(model))
    SharedPath(spark, path).write_bytes(buffer.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`."""
    arrays = dict(np.load(io.BytesIO(SharedPath(spark, path).read_bytes())))
    return LanguageModel(tuple(arrays.pop("languages").tolist()), **arrays)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label (column of `scores`) on the best-scoring path, subtracting `penalty` per switch.

    Words are packed in time-major order: the n-th words of all texts are contiguous, longest text first. Each
    decoding step can then advance all unfinished texts with a single slice.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(length_ranks, lengths)
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_indices] = scores.T
    step_offsets = step_offsets.tolist()
    step_bounds = list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))

    for prev_start, start, end in step_bounds:
        previous = trellis[:, prev_start : prev_start + end - start]
        trellis[:, start:end] += np.maximum(
            previous - np.maximum.reduce(previous), -penalty
        )
    path = trellis.argmax(axis=0)
    keep_label = trellis >= trellis.max(axis=0) - penalty
    word_indices = np.arange(len(path))
    for prev_start, start, end in reversed(step_bounds):
        previous = slice(prev_start, prev_start + end - start)
        next_labels = path[start:end]
        np.copyto(
            path[previous],
            next_labels,
            where=keep_label[next_labels, word_indices[previous]],
        )
    return path[packed_indices]


def _count_features(words: ScriptWords) -> np.ndarray:
    """Return the n-gram feature counts concatenated with the word counts per script."""
    word_counts = np.bincount(words.numbers).astype(float)
    ngram_counts = sum(
        np.bincount(ngrams, np.repeat(word_counts, np.diff(offsets)), NUM_FEATURES)
        for ngrams, offsets in words.grams()
    )
    ngram_counts[0] = 0
    return np.concatenate(
        [ngram_counts, np.bincount(words.scripts, minlength=NUM_SCRIPT_CODES)],
        dtype=float,
    )


def _build_model(
    languages: tuple[str, ...], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    background_probs = ngram_probs.mean(axis=1, keepdims=True) + 1 / NUM_FEATURES
    # Each letter contributes one n-gram of every length, so divide by the number of lengths to avoid overcounting.
    weights = (
        np.log((1 - _SMOOTHING) * ngram_probs / background_probs + _SMOOTHING)
        / MAX_NGRAM_LENGTH
    )
    candidates = (
        script_counts / np.maximum(script_counts.sum(axis=0), 1) >= _MIN_SCRIPT_SHARE
    )
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        languages, weights.astype(np.float32), candidates, script_table()
    )
