"""Test piece encoding against the SentencePiece library, and round-trip decoding."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents,
    odd_rows,
    to_utf8_array,
)
from wardline.llm.arrays import flatten, to_list_array
from wardline.llm.frames import store
from wardline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from wardline.llm.word_cache import WordCache, resolve_tokenizer_path

FRAGMENTS = [
    " ",
    " " * 19,
    "\n",
    "a",
    "b",
    "c",
    "ab" * 30,
    "the",
    "inter",
    "tion",
    "É",
    "ла",
    "漢",
    "🩺",
    "12",
    "-" * 9,
]


def make_unigram_model() -> sentencepiece_model_pb2.ModelProto:
    """Build a synthetic unigram model with randomly scored pieces of up to three characters."""
    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(12)
    piece_types = model.SentencePiece
    model.trainer_spec.byte_fallback, model.normalizer_spec.remove_extra_whitespaces = (
        True,
        False,
    )
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for chars in (
        chars for length in (1, 2, 3) for chars in product("▁abc", repeat=length)
    ):
        if len(chars) == 1 or rng.random() < 0.6:
            model.pieces.add(piece="".join(chars), score=-rng.randint(100, 900) / 64)
    return model


def load_encoders(
    serialized: bytes, lossy: bool = False
) -> tuple[PieceModel, SentencePieceProcessor]:
    return PieceModel(serialized, lossy), SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def merging():
    return load_encoders(
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )


@pytest.fixture(scope="module")
def unigram():
    return load_encoders(make_unigram_model().SerializeToString())


@pytest.fixture(scope="module", params=["byte fallback", "unknown ids"])
def normalising(request):
    """Return encoders for the BPE model, modified to normalise case, compatibility characters and whitespace."""
    parse_model = sentencepiece_model_pb2.ModelProto.FromString
    model = parse_model(
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
    )
    normalizer_spec = parse_model(
        SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    ).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    if request.param == "unknown ids":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return load_encoders(model.SerializeToString(), lossy=True)


hypothesis_settings = settings(
    max_examples=120, deadline=None, derandomize=True, database=None
)
any_text = st.text(st.characters(codec="utf-8", exclude_characters="▁"))
batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | any_text,
    min_size=1,
    max_size=8,
)


@hypothesis_settings
@given(batches)
def test_bpe_ids_match_sentencepiece(merging, texts):
    model, reference = merging
    ids = model.encode(to_utf8_array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert model.decode(ids) == to_utf8_array(texts)


def test_ids_of_concatenated_pieces_match_sentencepiece(merging):
    model, reference = merging
    pieces = [
        reference.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(reference))
    ]
    texts = [
        left + right.lstrip()
        for left, right in zip(pieces, random.Random(13).sample(pieces, len(pieces)))
    ]
    assert model.encode(to_utf8_array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@hypothesis_settings
@given(batches)
def test_unigram_segmentation_score_matches_sentencepiece(unigram, texts):
    model, reference = unigram
    ids = model.encode(to_utf8_array(texts))
    for actual_ids, reference_ids in zip(
        ids.to_pylist(), reference.encode(texts, num_threads=1)
    ):
        assert sum(map(reference.get_score, actual_ids)) == sum(
            map(reference.get_score, reference_ids)
        )
    assert model.decode(ids) == to_utf8_array(texts)


@hypothesis_settings
@given(batches)
def test_lossy_model_ids_match_sentencepiece(normalising, texts):
    model, reference = normalising
    texts = [*texts, "🩺🩺", "🩺 a▁b", " ", ""]
    assert model.encode(to_utf8_array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_lossy_model_decodes_to_normalised_text(spark, normalising):
    model, _ = normalising
    rows = [(1, "  The\tﬁrst   Ⅸ "), (2, None), (3, " \n")]
    result = decode_pieces(encode_pieces(make_documents(spark, rows), model), model)
    assert_rows_equal(
        result.select("doc_id", "decoded"), [(1, "the first ix"), (2, ""), (3, "")]
    )


def test_encode_decode_round_trip(spark, merging):
    model, reference = merging
    rows = odd_rows()
    result = store(
        decode_pieces(encode_pieces(make_documents(spark, rows), model), model)
    )
    assert_rows_equal(
        result.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    expected = [
        (doc_id, reference.encode(text or ""))
        for doc_id, text in rows
        if "▁" not in (text or "")
    ]
    assert_rows_equal(
        result.filter("decoded NOT LIKE '%▁%'").select("doc_id", "ids"), expected
    )
    assert_extra_columns_preserved(result, "ids")
    assert decode_pieces(
        encode_pieces(make_documents(spark, []), model), model
    ).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, merging):
    cases = [
        (None, ""),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, None, -1, 10**6], "a ⁇  ⁇  ⁇ "),
        ([258], "�"),
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids, _ in cases], "ids array<int>"
    ).coalesce(1)
    assert_rows_equal(decode_pieces(encoded_df, merging[0]), cases)


def test_lossy_model_is_rejected_by_default():
    model = make_unigram_model()
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalisation"):
        PieceModel(model.SerializeToString())


@pytest.mark.parametrize(("max_bytes", "calls"), [(2**20, 1), (0, 2)])
def test_words_are_tokenized_once_until_the_cache_is_full(max_bytes, calls):
    tokenized_batches = []

    def tokenize_as_bytes(words):
        tokenized_batches.append(words)
        return to_list_array(flatten(words)[0].astype(np.int32), flatten(words)[1])

    cache = WordCache(tokenize_as_bytes, max_bytes)
    text = TextGenerator(14).text(200)
    data, offsets = flatten(to_utf8_array([text]))
    for _ in range(2):
        assert cache.encode(data, offsets, data == 32).to_pylist() == [
            list(text.encode())
        ]
    assert len(tokenized_batches) == calls
