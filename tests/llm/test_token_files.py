"""Test token files against the tokenizers library, a standard Zstandard decoder and the seekable format spec."""

from __future__ import annotations

import io
import struct
from itertools import accumulate
from pathlib import Path

import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import TextGenerator, make_documents, odd_rows, to_utf8_array
from wardline.llm.byte_pairs import TextEncoder
from wardline.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from wardline.llm.token_files import read_token_files, write_token_files
from wardline.llm.word_cache import resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "the",
    "É",
    "漢",
    "12",
    "'s",
    "'",
    ".",
    "!?",
]
FRAGMENTS += ["<|endoftext|>", "<", "|", "\x00", "🩺"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(to_utf8_array(texts)).to_pylist() == expected


def make_seekable_bytes(*payloads: bytes) -> bytes:
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    return stream.getvalue()


def test_file_is_valid_zstandard_with_standard_seek_table():
    file_bytes = make_seekable_bytes(b"first", b"", b"third" * 100)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(file_bytes, read_across_frames=True)
        .read()
    )
    assert decompressed == b"first" + b"third" * 100
    assert file_bytes[-9:] == struct.pack("<IBI", 4, 0x80, 0x8F92EAB1)
    magic, table_size, _, decompressed_size, checksum = struct.unpack_from(
        "<5I", file_bytes, len(file_bytes) - 9 - 4 * 12 - 8
    )
    assert (magic, table_size, decompressed_size, checksum) == (
        0x184D2A5E,
        57,
        5,
        xxhash.xxh64_intdigest(b"first") % 2**32,
    )


def test_corruption_is_detected_and_other_frames_remain_readable():
    """The damage is made up for the test."""
    file_bytes = make_seekable_bytes(b"first", b"second")
    reader = SeekableReader(io.BytesIO(file_bytes.replace(b"first", b"fyrst")))
    assert (reader.frame(1), reader.note()) == (b"second", b"note")
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.frame(0)
    for truncated in (file_bytes[:-1], file_bytes[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_documents_round_trip_in_doc_id_order(spark, tmp_path, configure):
    configure(
        adaptive_coalescePartitions_enabled=False, execution_arrow_maxRecordsPerBatch=7
    )
    generator = TextGenerator(11)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    path = str(tmp_path / "token files")
    rows = [
        *odd_rows(),
        *((doc_id, generator.text(20)) for doc_id in generator.sample(range(500), 90)),
    ]
    write_token_files(make_documents(spark, rows), path, tokenizer_path, file_bytes=1)
    assert len(list(Path(path).glob("*.zst"))) > 10

    reference = Tokenizer.from_file(tokenizer_path)
    doc_ids, offsets, token_counts, ids = zip(
        *sorted(
            collect_sorted_rows(read_token_files(spark, path)), key=lambda row: row[1]
        )
    )
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert_rows_equal(zip(doc_ids, ids), expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert token_counts == tuple(map(len, ids)) and offsets == (
        0,
        *accumulate(token_counts[:-1]),
    )


def test_only_the_requested_documents_are_decompressed(spark, tmp_path):
    """The damage is made up for the test."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        make_documents(spark, [(1, "a"), (2, "b"), (3, "c")]),
        str(tmp_path),
        tokenizer_path,
        end_id=70_000,
    )
    for file in tmp_path.glob("*.zst"):
        file.write_bytes(
            file.read_bytes().replace(struct.pack("<2I", 64, 70_000), bytes(8))
        )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path), [3, 99]), [(3, 4, 2, [66, 70_000])]
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path), [1]).collect()


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    args = (
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
