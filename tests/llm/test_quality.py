"""Test the quality classifier with numerical gradient checks and held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
    to_utf8_array,
)
from wardline.llm.convnet import CHUNK_BYTES, FILTER_BYTES, ByteConvNet, Chunks
from wardline.llm.quality import (
    TrainingConfig,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Prose, and as every third text some kind of junk. The junk is made up for the test."""
    generator, rows = TextGenerator(15), []
    for doc_id in range(count):
        words = generator.words(generator.randint(30, 150))
        low_quality_text = generator.choice(
            [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words), words[0]]
        )
        rows.append(
            (doc_id, " ".join(words), 1)
            if doc_id % 3
            else (doc_id, low_quality_text, 0)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_texts(200)
    labels = [(doc_id, label) for doc_id, _, label in rows]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9001, 0), (777, 1)]
    docs = make_documents(spark, [*rows, *odd_rows()])
    return fit_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        TrainingConfig(texts=150, steps=60),
    )


def test_classifies_held_out_texts(spark, model):
    rows = make_labelled_texts(500)[200:]
    predictions = dict(
        score_quality(make_documents(spark, rows), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert np.mean([predictions[doc_id] == label for doc_id, _, label in rows]) > 0.97


def test_scores_edge_case_rows_independently(spark, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path / "model.npz"))
    rows = odd_rows()
    result_df = score_quality(
        make_documents(spark, rows),
        load_quality_model(spark, str(tmp_path / "model.npz")),
    )
    scores = [
        model.probabilities(Chunks.of(to_utf8_array([text or ""]))).item()
        for _, text in rows
    ]
    assert all(0 <= score <= 1 for score in scores)
    expected = [
        (doc_id, score, int(score >= 0.5)) for (doc_id, _), score in zip(rows, scores)
    ]
    assert_rows_equal(result_df.select("doc_id", "score", "predicted"), expected)
    assert_extra_columns_preserved(result_df, "score")
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_detects_low_quality_text_after_clean_prefix(model):
    generator = TextGenerator(16)
    prefix = generator.text(2000)
    clean_score, noisy_score = model.probabilities(
        Chunks.of(to_utf8_array([prefix, prefix + " | ".join(generator.words(30_000))]))
    )
    assert noisy_score < 0.5 < clean_score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = make_documents(spark, [(1, "one"), (2, None)])
    constant_model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_quality(docs, constant_model).collect()
    ] == pytest.approx([score] * 2)


@pytest.mark.parametrize(
    "size", [1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - FILTER_BYTES + 2, 5000]
)
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).bytes(size).hex()[:size]
    chunks = [
        bytes(row[row < 256].tolist()).decode()
        for row in Chunks.of(to_utf8_array([text])).symbols
    ]
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradients_agree_with_finite_differences():
    _, texts, labels = zip(*make_labelled_texts(9))
    chunks, labels = Chunks.of(to_utf8_array(texts)), np.array(labels)
    network = ByteConvNet.fit(chunks, labels, steps=3)

    def loss(name: str, delta: np.ndarray) -> float:
        scores = ByteConvNet(
            **{**vars(network), name: getattr(network, name) + delta}
        ).probabilities(chunks)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in zip(vars(network), network.gradients(chunks, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            np.sum(step * gradient), rel=0.02
        )
