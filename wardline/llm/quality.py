"""Document quality scoring with a byte-level convolutional network."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.arrays import to_binary_array, flatten, lengths_to_offsets
from wardline.llm.convnet import CHUNK_BYTES, ByteConvNet, Chunks
from wardline.llm.frames import text_bytes, with_derived_columns
from wardline.llm.workers import make_text_udf
from wardline.sources.files import SharedPath

_BLOCK_BYTES = 2**20
_STORED_CHUNK_BYTES = 2 * CHUNK_BYTES


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most `texts` labelled documents, using `chunks` evenly spaced chunks of each.

    Documents are sampled by a hash of the id. Only the sample is collected to the driver: at most 12 MB by default.
    """

    texts: int = 3000
    chunks: int = 8
    steps: int = 200
    seed: int = 0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteConvNet:
    """Train a model to predict `labels.quality` (0 or 1) from document text, joining on `doc_id`.

    Null, conflicting and unmatched labels are ignored, and duplicate labels count once.
    If fewer than two label values remain, the model gives every text the same score.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample_order = F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id"
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = F.broadcast(valid_labels.orderBy(*sample_order).limit(config.texts))

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks = Chunks.of(texts, config.chunks)
        return to_binary_array(
            chunks.symbols.ravel(),
            lengths_to_offsets(chunks.counts) * _STORED_CHUNK_BYTES,
        ).cast(pa.binary())

    chunks_udf = make_text_udf(docs.sparkSession, sample_chunks, "binary", _BLOCK_BYTES)
    example = F.struct(
        chunks_udf("text").alias("chunks"), F.length("text").alias("size"), "label"
    )
    examples = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(sample, "doc_id")
        .groupBy("doc_id")
        .agg(F.max(example).alias("example"))
        .select("doc_id", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = flatten(examples["chunks"].combine_chunks())
    symbols = data.view(np.int16).reshape(-1, CHUNK_BYTES)
    counts = np.diff(offsets) // _STORED_CHUNK_BYTES
    chunks = Chunks(symbols, counts, examples["size"].to_numpy())
    return ByteConvNet.fit(
        chunks, examples["label"].to_numpy(), config.steps, config.seed
    )


def score_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = 0.5
) -> DataFrame:
    """Add a full-text quality `score` from 0 to 1, and `predicted` (1 if `score >= threshold`, else 0).

    The score depends only on the text, so identical texts get the same score. Null text is treated as empty.
    """
    score = _quality_score(docs.sparkSession, model)
    return with_derived_columns(
        docs,
        score,
        lambda value: {"score": value, "predicted": (value >= threshold).cast("int")},
    )


def drop_low_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be high quality, preserving all columns."""
    return docs.filter(_quality_score(docs.sparkSession, model) >= threshold)


def save_quality_model(spark: SparkSession, model: ByteConvNet, path: str) -> None:
    """Write the model parameters to a new file in NumPy's `.npz` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **vars(model))
    SharedPath(spark, path).write_bytes(buffer.getvalue())


def load_quality_model(spark: SparkSession, path: str) -> ByteConvNet:
    """Load a model saved by `save_quality_model`."""
    return ByteConvNet(**np.load(io.BytesIO(SharedPath(spark, path).read_bytes())))


def _quality_score(spark: SparkSession, model: ByteConvNet) -> Column:
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Chunks.of(texts)))

    return make_text_udf(spark, predict_probabilities, "double", _BLOCK_BYTES)(
        text_bytes()
    )
