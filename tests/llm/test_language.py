"""Test language identification on held-out texts and against an exhaustive search. The languages are synthetic."""

from __future__ import annotations

from itertools import product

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
from wardline.llm.arrays import lengths_to_offsets
from wardline.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_language,
    load_language_model,
    save_language_model,
)

SYLLABLES = {
    "aa": "an ber cli dor en fa gul hin is jo ka lem mo nur pé ra sto tü",
    "bb": "an en is ka ra wy sch oo quin vex tza ub",
    "cc": "ба ве ги до жу зы ка ле",
    "dd": "कि ता नु मे रो ला",
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return TextGenerator(seed, SYLLABLES[language]).text(num_words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 60, seed), language)
        for language in ("aa", *SYLLABLES)
        for seed in range(1, 30)
    ]
    rows += [(None, "aa"), ("123", "bb"), (generate_text("bb", 9000), None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_identifies_language_of_held_out_texts(spark, model):
    labels = dict(enumerate(list(SYLLABLES) * 25, start=100))
    rows = [
        (seed, generate_text(language, 8, seed).upper())
        for seed, language in labels.items()
    ]
    assert_rows_equal(
        identify_language(make_documents(spark, rows), model).select(
            "doc_id", "lang_pred"
        ),
        labels.items(),
    )


def test_segments_mixed_text_at_language_boundaries(model):
    aa_text = generate_text("aa", 40) + " stolem"
    bb_text = "schwy " + generate_text("bb", 12)
    (prediction,) = model.label(
        to_utf8_array([f"🩺 {aa_text}. {bb_text} (ба)"]), penalty=12
    ).to_pylist()
    aa_end = 2 + len(aa_text)
    bb_end = 4 + len(aa_text) + len(bb_text)
    expected_spans = [
        (2, aa_end, "aa"),
        (aa_end + 2, bb_end, "bb"),
        (bb_end + 2, bb_end + 4, "cc"),
    ]
    assert [tuple(span.values()) for span in prediction["spans"]] == expected_spans
    assert prediction["language"] == "aa" and 0.7 < prediction["score"] < 0.85


def test_switch_penalty_prevents_new_span_for_single_foreign_word(model):
    text = to_utf8_array(
        [f"{generate_text('aa', 9)} vex {generate_text('aa', 9)} 漢字"]
    )
    assert [
        len(model.label(text, penalty)[0]["spans"]) > 1 for penalty in (12, 0.5)
    ] == [False, True]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*odd_rows(), (1, "12 ... 34"), (2, "́"), (3, "漢字")]
    result_df = identify_language(make_documents(spark, rows), model)
    for row in result_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    assert_extra_columns_preserved(result_df, "score")
    assert model.label(to_utf8_array([""]), 12)[0]["language"].as_py() == "und"
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    path = str(tmp_path / "languages.npz")
    texts = to_utf8_array([generate_text(language, 9) for language in SYLLABLES])
    save_language_model(spark, model, path)
    assert load_language_model(spark, path).label(texts, 12) == model.label(texts, 12)


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    empty_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert (
        identify_language(make_documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_viterbi_decode_matches_exhaustive_search():
    offsets = lengths_to_offsets(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = np.random.default_rng(17).normal(size=(offsets[-1], 3))
    scores[::4, 1] = -np.inf
    paths = viterbi_decode(scores, offsets, penalty=0.8)
    for start, end in zip(offsets, offsets[1:]):
        path_scores = {
            path: sum(scores[pos, label] for pos, label in enumerate(path, start))
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(paths[start:end]) == max(path_scores, key=path_scores.get)
