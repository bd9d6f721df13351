"""Convert raw documents to token ids for training: quality filtering, deduplication, decontamination, tokenization.

The data directory contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes a session, the
output of the previous stage, and that directory. All stages but the last only filter rows and preserve every input
column. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.decontamination import drop_contaminated
from wardline.llm.exact_duplicates import drop_exact_duplicates
from wardline.llm.frames import store
from wardline.llm.near_duplicates import drop_near_duplicates
from wardline.llm.quality import drop_low_quality
from wardline.llm.queries import piece_model, quality_model, read_table
from wardline.llm.sentence_pieces import encode_pieces
from wardline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored 0.5 or higher by a model trained on the `labels` table, or all if there are no labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return `doc_id`, token `ids` and token count `n_tokens` for each document."""
    encoded_df = encode_pieces(docs, piece_model(spark))
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", keep_one_exact_copy),
    ("near_duplicates", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new Parquet table for the token ids")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
