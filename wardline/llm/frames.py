"""Shared DataFrame helpers for corpus operators: row keys, joins back to the documents, and materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import freeing_shuffles
from wardline.sources.scratch import materialize

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
MAX_BROADCAST_KEYS = 250_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of `text_or_empty`, exactly as stored."""
    return text_or_empty().cast("binary")


def utf8_bytes() -> Column:
    """Return the bytes of `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so they are safe to decode."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def row_key(null_sentinel: int = HIGHEST_ID) -> Column:
    """Build a (`doc`, `variant`) key that sorts by id and distinguishes different texts with the same or a null id.

    Null ids sort first or last depending on `null_sentinel`. Their variant orders them beyond even a row whose id
    equals the sentinel.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(null_sentinel))
    variant = F.shiftright(F.xxhash64(text_or_empty()), 2) + F.when(
        F.isnull("doc_id"), null_sentinel // 2
    ).otherwise(0)
    return F.struct(doc_id.alias("doc"), variant.alias("variant"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the original `doc_id` from a `row_key`."""
    return F.when(key["variant"].between(LOWEST_ID // 4, HIGHEST_ID // 4), key["doc"])


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo `folds`, equals `fold`. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold,
        F.lit(False),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and immediately free its shuffle files, which are no longer needed for recovery."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized fixed-width rows if there are few enough, to avoid shuffling the texts."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def with_derived_columns(
    docs: DataFrame, value: Column, fields: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add several columns derived from one expensive expression, which is evaluated only once."""
    temp_col = _temp_column_name()
    return (
        docs.withColumn(temp_col, value)
        .withColumns(dict(fields(F.col(temp_col))))
        .drop(temp_col)
    )


def annotate(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    fields: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join the documents to `results` (one row per `key`), avoiding column name collisions.

    `fields` builds the new columns from a struct of the matching row, which is null if there is no match.
    """
    temp_col = _temp_column_name()
    joined = docs.join(
        results.select(F.struct("*").alias(temp_col)),
        key == F.col(temp_col)["key"],
        "left",
    )
    return joined.withColumns(dict(fields(F.col(temp_col)))).drop(temp_col)


def semi_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in `keys`, a materialized single-column DataFrame."""
    return _filter_by_keys(docs, key, keys, "left_semi")


def anti_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in `keys`, a materialized single-column DataFrame."""
    return _filter_by_keys(docs, key, keys, "left_anti")


def select_kept_documents(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Filter documents by materialized `keep_flags` (`key`, `kept`; one per input row) and deduplicate by key.

    If rows share a key but differ in other columns, the one whose JSON representation sorts first is kept.
    """
    key_counts = keep_flags.groupBy("key", "kept").count()
    dropped_or_duplicated = store(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = anti_join_keys(docs, key, dropped_or_duplicated.select("key"))
    duplicate_keys = dropped_or_duplicated.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = semi_join_keys(docs, key, duplicate_keys).select(
        key.alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        duplicates.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    temp_col = _temp_column_name()
    return docs.join(
        broadcast_if_small(keys.toDF(temp_col)), key == F.col(temp_col), how
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
