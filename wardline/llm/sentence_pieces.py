"""Encode and decode text with a SentencePiece vocabulary."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from wardline.llm.arrays import (
    to_binary_array,
    flatten,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_list_array,
)
from wardline.llm.frames import utf8_bytes
from wardline.llm.viterbi import Segmenter, to_code_points
from wardline.llm.word_cache import TEXT_BYTES_PER_BATCH, WordCache
from wardline.llm.workers import prepare_workers, make_text_udf
from wardline.sources.files import SharedPath

_Piece = sentencepiece_model_pb2.ModelProto.SentencePiece
_Trainer = sentencepiece_model_pb2.TrainerSpec
# The marker that represents a space in a SentencePiece vocabulary.
_SPACE_MARK = "▁"


class PieceModel:
    """A unigram or BPE vocabulary. By default it must keep every text: with byte fallback, and without normalisation.

    The ids are those of the SentencePiece library, with one exception: a literal U+2581, which the library reads
    as a space, is spelled in bytes here, so that every text decodes to itself.

    With `lossy`, other vocabularies are taken too. Texts are then normalised by the vocabulary's own rules before
    the search, and without byte fallback a run of characters that no piece holds becomes one unknown id.
    """

    def __init__(self, serialized: bytes, lossy: bool = False):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        _validate_model(model, lossy)
        self._normalizer = (
            SentencePieceProcessor(model_proto=serialized) if lossy else None
        )
        self._prefix = model.normalizer_spec.add_dummy_prefix
        self._byte_fallback = model.trainer_spec.byte_fallback
        self._unknown_id = model.trainer_spec.unk_id
        self._byte_ids = np.full(256, self._unknown_id, np.int32)
        scores = {}
        ids = []
        surfaces = [b""] * len(model.pieces)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _Piece.NORMAL:
                text = piece.piece.replace(_SPACE_MARK, " ")
                scores[text], surfaces[piece_id] = piece.score, text.encode()
                ids.append(piece_id)
            elif piece.type == _Piece.BYTE:
                surfaces[piece_id] = bytes([int(piece.piece.strip("<>"), 16)])
                self._byte_ids[ord(surfaces[piece_id])] = piece_id
        self._ids = np.array([*ids, self._unknown_id], np.int32)
        self._segmenter = Segmenter(
            scores, follow_merges=model.trainer_spec.model_type == _Trainer.BPE
        )

        # Text can be split between two bytes that are never adjacent in a piece, except inside a UTF-8 character.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {
            pair for surface in surfaces for pair in zip(surface, surface[1:])
        }:
            self._separable[pair] = False
        surfaces[self._unknown_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str, lossy: bool = False) -> PieceModel:
        """Read a `.model` file."""
        return cls(SharedPath(spark, path).read_bytes(), lossy)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        data, offsets = self._prepared(texts)
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        ids = self._cache.encode(data, offsets, is_boundary)
        return ids if self._byte_fallback else self._with_unknowns_joined(ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = flatten(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        if self._prefix:
            has_prefix = np.diff(offsets) > 0
            has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
            data = np.delete(data, offsets[:-1][has_prefix])
            offsets = offsets - lengths_to_offsets(has_prefix)
        return to_binary_array(data, offsets).cast(pa.binary())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text bytes and offsets after applying any normalisation or dummy prefix."""
        if self._normalizer is not None:
            normalised = [
                self._normalizer.normalize(text.decode()) for text in texts.to_pylist()
            ]
            return flatten(
                pc.replace_substring(
                    pa.array(normalised, pa.large_string()), _SPACE_MARK, " "
                )
            )
        data, offsets = flatten(texts)
        if not self._prefix:
            return data, offsets
        is_nonempty = np.diff(offsets) > 0
        return np.insert(
            data, offsets[:-1][is_nonempty], ord(" ")
        ), offsets + lengths_to_offsets(is_nonempty)

    def _with_unknowns_joined(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids, offsets = flatten_list_array(id_lists)
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, _ = flatten(words)
        offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        piece_indices = self._segmenter.segment(
            to_code_points(data.tobytes().decode()), offsets
        )

        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_unknown = piece_indices == self._segmenter.unknown
        counts = np.where(is_unknown, np.diff(byte_offsets), piece_indices >= 0)
        ids = np.repeat(self._ids[piece_indices], counts)
        ids[np.repeat(is_unknown, counts)] = self._byte_ids[
            data[concat_ranges(byte_offsets[:-1][is_unknown], counts[is_unknown])]
        ]
        return to_list_array(ids, lengths_to_offsets(counts)[offsets])


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column with each text's token ids. No BOS or EOS is added, so null or empty text has no ids.

    Out-of-vocabulary characters fall back to byte ids. Only the text is read, and rows are encoded independently.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    encode_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.encode(texts),
        "array<int>",
        TEXT_BYTES_PER_BATCH,
    )
    return docs.withColumn("ids", encode_udf(utf8_bytes()))


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column and add the resulting text as `decoded`.

    Null lists and control ids decode to empty text. Null or out-of-range ids decode to the unknown piece. Byte ids
    that are not valid UTF-8 decode to U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(id_lists)

    return encoded_df.withColumn(
        "decoded",
        F.make_valid_utf8(F.arrow_udf(decode, "binary")("ids").cast("string")),
    )


def _validate_model(model: sentencepiece_model_pb2.ModelProto, lossy: bool) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported_features = {
        "a type other than unigram or BPE": trainer.model_type
        not in (_Trainer.UNIGRAM, _Trainer.BPE),
        "spaces at the ends of pieces": trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": {piece.type for piece in model.pieces}
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
    }
    if violations := [
        name for name, is_present in unsupported_features.items() if is_present
    ]:
        raise ValueError(
            f"This vocabulary is not supported, as it has {' and '.join(violations)}."
        )
    lossy_features = {
        "no byte fallback": not trainer.byte_fallback,
        "normalisation": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
    }
    if not lossy and (
        violations := [
            name for name, is_present in lossy_features.items() if is_present
        ]
    ):
        raise ValueError(
            f"This vocabulary loses text, as it has {' and '.join(violations)}. Pass lossy=True to use it."
        )
