"""Read and write compressed token ID files with random access by document.

Each document is one frame of a seekable Zstandard file: its token IDs followed by an end-of-document token, stored
as little-endian uint16, or uint32 for larger vocabularies. The file's metadata lists the document IDs. A Parquet
table, `manifest`, in the same directory has one row per file.

Every task attempt writes to unique file names, and the manifest, which Spark commits last, lists only files from
successful attempts. A lost executor can therefore leave an orphaned file, but never a corrupt or partial corpus.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    to_binary_array,
    bounded_slices,
    byte_slices,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from wardline.llm.byte_pairs import TextEncoder
from wardline.llm.frames import HIGHEST_ID, utf8_bytes
from wardline.llm.seekable import SeekableReader, SeekableWriter
from wardline.llm.word_cache import TEXT_BYTES_PER_BATCH
from wardline.llm.workers import prepare_workers
from wardline.sources.files import SharedPath

_WRITTEN_FILES_SCHEMA = "task int, number int, file string, first_id long, last_id long, documents long, tokens long, id_bytes int"
_BUFFER_BYTES = 2**20
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_bytes: int = 2**28,
) -> None:
    """Tokenize each document in full and write the token IDs to the new directory `path`, sorted by `doc_id`.

    `tokenizer_path` points to a JSON file from the `tokenizers` library. The only special token added is `end_id`,
    after each document. Each file holds the tokens for at most roughly `file_bytes` of input text.

    Null or empty text produces only `end_id`. Every row is written: rows with duplicate IDs are adjacent and
    ordered by text hash, and rows with null IDs come last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = SharedPath(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files.")
    location = folder.qualified()
    encoder = TextEncoder(SharedPath(spark, tokenizer_path).read_text())
    token_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size() - 1, end_id) < 2**16 else "<u4"
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in byte_slices(batch["text"], TEXT_BYTES_PER_BATCH)
        )
        for file_index, first_block in enumerate(blocks):
            file_blocks = chain(
                [first_block],
                islice(blocks, max(file_bytes // TEXT_BYTES_PER_BATCH - 1, 0)),
            )
            encoded = (
                (block["doc_id"], broadcast_encoder.value.encode(block["text"]))
                for block in file_blocks
            )
            sort_keys = {
                "task": first_block["task"][:1],
                "number": pa.array([file_index], pa.int32()),
            }
            yield pa.record_batch(
                {**sort_keys, **_write_file(location, encoded, token_dtype, end_id)}
            )

    sort_cols = F.asc_nulls_last("doc_id"), "tie_break"
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), utf8_bytes().alias("text")
        )
        .withColumn("tie_break", F.xxhash64("text"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    files = sorted_docs.select(
        F.spark_partition_id().alias("task"), "doc_id", "text"
    ).mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA)
    # The unpartitioned window is small: one row per file, not per document.
    start_offset = F.sum("tokens").over(Window.orderBy("task", "number")) - F.col(
        "tokens"
    )
    files.withColumn("start", start_offset).drop("task", "number").write.parquet(
        str(folder / "manifest")
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    If `doc_ids` is given, files are pruned by ID range and only matching frames are decompressed. `ids` includes the
    trailing end-of-document token. It is an array or, if `packed`, a binary value of little-endian uint32 values.
    A corrupt frame fails the read.
    """
    prepare_workers(spark)
    folder = SharedPath(spark, path)
    location = folder.qualified()
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None:
                yield from _read_file(location, entry, None, packed)
            elif len(
                ids_in_range := requested_ids[
                    (requested_ids >= entry["first_id"])
                    & (requested_ids <= entry["last_id"])
                ]
            ):
                yield from _read_file(
                    location, entry, set(ids_in_range.tolist()), packed
                )

    manifest = spark.read.parquet(str(folder / "manifest"))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Hadoop leaves local paths unescaped, so they are not parsed as URIs."""
    return FileSystem.from_uri(location.removeprefix("file:"))


def _write_file(
    location: str,
    blocks: Iterable[tuple[pa.Array, pa.ListArray]],
    token_dtype: np.dtype,
    end_id: int,
) -> dict[str, list | pa.Array]:
    fs, folder = _resolve_filesystem(location)
    fs.create_dir(folder)
    file_name, doc_ids, token_count = f"tokens-{uuid.uuid4().hex}.zst", [], 0
    with fs.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for block_doc_ids, encoded in blocks:
            token_ids, offsets = flatten_list_array(encoded)
            buffer = memoryview(
                np.insert(token_ids.astype(token_dtype), offsets[1:], end_id).view(
                    np.uint8
                )
            )
            byte_offsets = (
                (offsets + np.arange(len(offsets))) * token_dtype.itemsize
            ).tolist()
            for start, end in zip(byte_offsets, byte_offsets[1:]):
                writer.add(buffer[start:end])
            doc_ids += block_doc_ids.to_pylist()
            token_count += len(token_ids) + len(block_doc_ids)
        writer.finish(json.dumps(doc_ids).encode())
    first_id, last_id = (
        HIGHEST_ID if doc_id is None else doc_id for doc_id in (doc_ids[0], doc_ids[-1])
    )
    entry = {
        "file": file_name,
        "first_id": first_id,
        "last_id": last_id,
        "documents": len(doc_ids),
        "tokens": token_count,
    }
    return {
        **{column: [value] for column, value in entry.items()},
        "id_bytes": pa.array([token_dtype.itemsize], "int32"),
    }


def _read_file(
    location: str, entry: dict, requested_ids: set[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(location)
    with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
        reader = SeekableReader(stream)
        doc_ids = json.loads(reader.note())
        token_counts = reader.sizes // entry["id_bytes"]
        start_offsets = entry["start"] + lengths_to_offsets(token_counts)
        selected_frames = np.flatnonzero(
            [requested_ids is None or doc_id in requested_ids for doc_id in doc_ids]
        )
        for batch_slice in bounded_slices(
            lengths_to_offsets(token_counts[selected_frames]), _TOKENS_PER_BATCH
        ):
            frames, offsets = selected_frames[batch_slice], lengths_to_offsets(
                token_counts[selected_frames[batch_slice]]
            )
            token_ids = np.frombuffer(
                b"".join(map(reader.frame, frames)), f"<u{entry['id_bytes']}"
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [doc_ids[frame] for frame in frames], pa.int64()
                    ),
                    "start": start_offsets[frames],
                    "n_tokens": token_counts[frames],
                    "ids": (
                        to_binary_array(token_ids, 4 * offsets).cast(pa.binary())
                        if packed
                        else to_list_array(token_ids, offsets)
                    ),
                }
            )
