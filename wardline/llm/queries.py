"""Report queries for each corpus operator, over a folder of `documents`, `labels` and `benchmark` Parquet tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.convnet import ByteConvNet
from wardline.llm.decontamination import find_contamination
from wardline.llm.exact_duplicates import find_exact_duplicates
from wardline.llm.frames import in_fold, text_bytes, text_or_empty
from wardline.llm.language import fit_language_model, identify_language
from wardline.llm.near_duplicates import find_near_duplicates
from wardline.llm.quality import fit_quality_model, score_quality
from wardline.llm.repeated_bytes import remove_repeated_bytes
from wardline.llm.repeated_words import remove_repeated_words
from wardline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from wardline.llm.sharding import assign_shards, stored_size
from wardline.llm.token_files import read_token_files, write_token_files
from wardline.llm.word_cache import resolve_tokenizer_path
from wardline.sources.scratch import create_scratch_folder

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query used to validate a report. It is not designed to scale."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")


def quality_model(spark: SparkSession, folder: str) -> ByteConvNet:
    """Fit a quality model on the folder's labels, holding out one third."""
    return fit_quality_model(
        read_table(spark, folder),
        read_table(spark, folder, "labels").filter(~_quality_fold()),
    )


def piece_model(spark: SparkSession, tokenizers: str | None = None) -> PieceModel:
    """Load the default SentencePiece model."""
    return PieceModel.load(spark, resolve_tokenizer_path(PIECE_VOCABULARY, tokenizers))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_table(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score and whether it is in the held-out fold."""
    scored = score_quality(read_table(spark, folder), quality_model(spark, folder))
    return scored.select(
        "doc_id", _quality_fold().alias("held_out"), "score", "predicted"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and where."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_items"), "overlaps"
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as token files to a scratch folder, read them back and report each document's entry."""
    path = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, folder),
        path,
        resolve_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizers),
    )
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; report word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, folder))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report byte counts and a digest of each remaining text."""
    deduplicated = remove_repeated_bytes(read_table(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    duplicate_groups = find_exact_duplicates(read_table(spark, folder))
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of near-equal byte size, keeping identical texts adjacent."""
    doc_stats = read_table(spark, folder).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    assignments = assign_shards(
        doc_stats,
        NUM_SHARDS,
        size=F.col("size"),
        group=F.struct("text_hash", "text_crc32", "size"),
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def piece_encodings(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they decode to the original text."""
    model = piece_model(spark, tokenizers)
    decoded = decode_pieces(encode_pieces(read_table(spark, folder), model), model)
    round_trip = (F.col("decoded") == text_or_empty()).alias("round_trip")
    return decoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), round_trip
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder)
    held_out = in_fold(2, folds=4)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def _quality_fold() -> Column:
    return in_fold(1, folds=3)
