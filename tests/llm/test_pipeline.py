"""Test the pipeline on injected bad records, and the reports against reference SQL and a shared dataset's labels."""

from __future__ import annotations

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import (
    assert_rows_equal,
    get_data_dir,
    collect_sorted_rows,
    run_jobs_concurrently,
)
from tests.llm.corpus import TextGenerator, make_documents, odd_rows
from tests.llm.test_quality import make_labelled_texts
from wardline.llm import frames, queries
from wardline.llm.frames import store
from wardline.llm.sentence_pieces import decode_pieces

TEXTS = make_labelled_texts(120)
BENCHMARK_ITEM = TextGenerator(18).text(30)
QUERIES_WITH_REFERENCE_SQL = ("exact_duplicate_groups", "repeated_word_removal")


def write(data_dir: Path, table: str, rows: list[tuple], **dtypes: str) -> None:
    columns = {
        name: pa.array([row[index] for row in rows], dtypes[name])
        for index, name in enumerate(dtypes)
    }
    pq.write_table(pa.table(columns), data_dir / f"{table}.parquet")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write labelled texts plus an exact duplicate of text 1, a near-duplicate pair and a contaminated document."""
    path = tmp_path_factory.mktemp("corpus")
    generator = TextGenerator(19)
    long_text = generator.text(200)
    injected_texts = [
        TEXTS[1][1],
        long_text,
        generator.edited(long_text, 2),
        f"{generator.text(90)} {generator.edited(BENCHMARK_ITEM, 3)}",
    ]
    write(
        path,
        "documents",
        [*TEXTS, *enumerate(injected_texts, 500)],
        doc_id="int64",
        text="string",
    )
    write(
        path,
        "labels",
        [(doc_id, label) for doc_id, _, label in TEXTS],
        doc_id="int64",
        quality="int32",
    )
    write(path, "benchmark", [(0, BENCHMARK_ITEM)], item_id="int64", text="string")
    return str(path)


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_pipeline_drops_only_low_quality_duplicate_and_contaminated_docs(
    spark, folder, configure, monkeypatch, joins
):
    if joins == "shuffled":
        configure(autoBroadcastJoinThreshold=-1)
        monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", -1)
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, folder), queries.piece_model(spark)
    )
    texts = dict(collect_sorted_rows(queries.read_table(spark, folder)))
    expected_ids = {doc_id for doc_id, _, label in TEXTS if label} - {1} | {500, 501}
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, texts[doc_id]) for doc_id in expected_ids],
    )


@pytest.mark.parametrize("rows", [[], odd_rows()], ids=["empty", "odd"])
def test_all_stages_handle_empty_and_edge_case_input(spark, folder, rows):
    docs = store(make_documents(spark, rows))
    jobs = {
        name: lambda *_, stage=stage: stage(spark, docs, folder)
        for name, stage in corpus_pipeline.STAGES
    }
    results = {
        name: future.result()
        for name, future in run_jobs_concurrently(jobs, spark, folder).items()
    }
    assert results.pop("sentence_pieces").count() == len(rows)
    for result_df in results.values():
        assert result_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(result_df)
        ) <= set(collect_sorted_rows(docs))
    counts = [
        results[name].count()
        for name in ("exact_duplicates", "near_duplicates", "decontamination")
    ]
    assert counts == ([11, 8, 15] if rows else [0, 0, 0])


@pytest.fixture(scope="module")
def reports(spark):
    names = (
        *QUERIES_WITH_REFERENCE_SQL,
        "quality_scores",
        "document_languages",
        "balanced_shards",
        "token_file_index",
    )
    return run_jobs_concurrently(
        {name: getattr(queries, name) for name in names}, spark, get_data_dir("sf0.01")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql(reports, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{get_data_dir('sf0.01')}/documents.parquet'"
        )
        assert_rows_equal(
            reports[name].result(),
            connection.execute(queries.get_reference_sql(name)).fetchall(),
        )


@pytest.mark.parametrize(
    ("name", "truth", "right", "fold", "folds"),
    [
        ("quality_scores", "labels", "predicted = quality", 1, 3),
        ("document_languages", "documents", "lang_pred = lang", 2, 4),
    ],
)
def test_held_out_split_and_prediction_accuracy(
    spark, reports, name, truth, right, fold, folds
):
    report_df = reports[name].result()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in report_df.collect()
    )
    held_out_df = report_df.filter("held_out").join(
        queries.read_table(spark, get_data_dir("sf0.01"), truth), "doc_id"
    )
    assert held_out_df.selectExpr(f"avg(int({right}))").first()[0] > 0.95


def test_shards_and_token_files_list_every_document(spark, reports):
    texts = collect_sorted_rows(
        queries.read_table(spark, get_data_dir("sf0.01")).select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_rows_equal(
        reports["balanced_shards"].result().select("doc_id", "size", "text_crc32"),
        expected,
    )
    index_rows = sorted(collect_sorted_rows(reports["token_file_index"].result()))
    assert [row[0] for row in index_rows] == sorted(dict(texts))
    assert [row[1] for row in index_rows] == [
        0,
        *(start + count for _, start, count, _ in index_rows[:-1]),
    ]
