"""Operators that materialize or shuffle intermediate results return the same rows after task retries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import TextGenerator, make_documents
from wardline.llm.decontamination import find_contamination
from wardline.llm.exact_duplicates import find_exact_duplicates
from wardline.llm.frames import store
from wardline.llm.near_duplicates import find_near_duplicates
from wardline.llm.repeated_bytes import remove_repeated_bytes
from wardline.llm.repeated_words import remove_repeated_words
from wardline.llm.sharding import assign_shards
from wardline.llm.token_files import read_token_files, write_token_files
from wardline.llm.word_cache import resolve_tokenizer_path
from wardline.sources.scratch import create_scratch_folder

PASSAGE = TextGenerator(21).text(30)


def fail_first_attempt(docs: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has yielded its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    return docs.mapInArrow(inject_failure, docs.schema)


def through_token_files(docs: DataFrame) -> DataFrame:
    path = create_scratch_folder(docs.sparkSession)
    write_token_files(docs, path, resolve_tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession, path)


def five_shards(docs: DataFrame) -> DataFrame:
    return assign_shards(docs, 5)


def contamination(docs: DataFrame) -> DataFrame:
    return find_contamination(
        docs, make_documents(docs.sparkSession, [(0, PASSAGE)], "item_id")
    )


@pytest.fixture(scope="module")
def docs(spark):
    generator = TextGenerator(22)
    texts = [generator.text(120) for _ in range(20)]
    texts += [
        *texts[:5],
        *(generator.edited(text, 1) for text in texts[3:9]),
        PASSAGE,
        f"{generator.text(40)} {PASSAGE}",
    ]
    return store(
        make_documents(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .repartition(2)
    )


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_duplicates,
        find_near_duplicates,
        remove_repeated_words,
        remove_repeated_bytes,
        contamination,
        five_shards,
        through_token_files,
    ],
)
def test_task_retries_do_not_change_results(docs, operator):
    assert_rows_equal(
        operator(fail_first_attempt(docs)), collect_sorted_rows(operator(docs))
    )
