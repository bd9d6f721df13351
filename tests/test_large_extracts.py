"""Tests for loading multiline CSV files too large for one task. All data, including corrupt records, is synthetic."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.records import write_csv, write_extracts
from tests.test_refresh import EDGE_CASE_CELLS
from tests.test_silver import EXAMPLE
from wardline.plans.bronze import ExtractError, ingest_extracts
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.plans.refresh import refresh
from wardline.sources.extracts import open_extract, read_extract
from wardline.sources.scratch import create_scratch_folder, scratch_scope
from wardline.sources.store import TableStore

HEADER = ("id", "note")
NOTES = [(first, second) for first in EDGE_CASE_CELLS for second in EDGE_CASE_CELLS]
LINES = "".join(f'{i},"two\nlines"\n' for i in range(300))


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure(files_maxPartitionBytes=1000)


def max_rows_per_file(store: TableStore, table: str) -> int:
    return max(
        row_count
        for _, row_count in store.read(table)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )


def test_rows_per_task_stay_bounded_as_multiline_file_grows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for num_rows in (250, 1000):
        rows = [(f"{i:07}", "two\nlines") for i in range(num_rows)]
        write_csv(tmp_path / "patients.csv", [HEADER, *rows])
        ingest_extracts(spark, str(tmp_path), str(store.root))
        assert_rows_equal(store.read("bronze_patients"), rows)
        assert max_rows_per_file(store, "bronze_patients") <= 50


def test_refresh_splits_large_file_and_builds_same_silver_tables(
    spark, tmp_path, folder_of, configure
):
    configure(files_maxPartitionBytes=10_000)
    chart_events = [
        record | {"valuestring": "two\nlines"} for record in EXAMPLE["chartevents"]
    ] * 40
    tables = EXAMPLE | {"chartevents": chart_events}
    store = TableStore(spark, str(tmp_path / "store"))
    refresh(spark, write_extracts(tmp_path / "in", tables), str(store.root))
    assert (
        store.read("bronze_chartevents").count()
        == len(chart_events)
        > 3 * max_rows_per_file(store, "bronze_chartevents")
    )
    expected_layers = Layers.open(spark, folder_of(**tables))
    for table, name in SILVER_TABLES.items():
        assert_rows_equal(store.read(name), getattr(expected_layers, table))


def test_large_gzip_file_is_read_in_one_task_with_warning(spark, tmp_path, caplog):
    (tmp_path / "notes.csv.gz").write_bytes(
        gzip.compress(f"id,note\n{LINES}".encode(), compresslevel=0)
    )
    with open_extract(spark, str(tmp_path / "notes.csv.gz")) as extract_df:
        assert "one task" in caplog.text
        assert_rows_equal(extract_df, [(str(i), "two\nlines") for i in range(300)])


@pytest.mark.parametrize(
    ("separator", "line_end", "mark"), [(",", "\n", ""), ("|", "\r\n", "\ufeff")]
)
def test_file_splitting_preserves_all_values(
    spark, tmp_path, separator, line_end, mark
):
    oversized_rows = [
        ("many\r\nlines\n" * 400, 'looks,"whole"\n7,"too"\n' * 200),
        ("x" * 3000, "y" * 3000 + "\n"),
    ]
    rows = [*NOTES, *oversized_rows, HEADER, (None, None), *oversized_rows]
    path = tmp_path / "notes.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        file.write(mark)
        csv.writer(file, delimiter=separator, lineterminator=line_end).writerows(
            [HEADER, *rows]
        )
        file.write(f"no{separator}line end")
    with open_extract(spark, str(path), sep=separator) as extract_df:
        assert extract_df.columns == list(HEADER) and len(extract_df.inputFiles()) > 5
        assert_rows_equal(extract_df, [*rows, ("no", "line end")])


def test_folder_extract_is_split_and_part_files_are_cleaned_up(
    spark, tmp_path, configure
):
    configure(files_openCostInBytes=1)
    for name, rows in {
        "long": NOTES,
        "short": NOTES[:3],
        "shorter": NOTES[:2],
        "empty": [],
    }.items():
        write_csv(tmp_path / f"{name}.csv", [HEADER, *rows])
    with scratch_scope(spark):
        scratch_dir = Path(create_scratch_folder(spark).removeprefix("file:")).parent
        with open_extract(spark, str(tmp_path)) as extract_df:
            assert len(list(scratch_dir.rglob("*.gz"))) > 5
            assert_rows_equal(extract_df, NOTES + NOTES[:3] + NOTES[:2])
        assert not list(scratch_dir.rglob("part-*"))


@pytest.mark.parametrize(
    "text",
    [
        f'id,note\n1,5" wide\n{LINES}2,6" tall\n',
        f'id,note\n{LINES}1,"cut\noff',
        f'id,"a\nnote"\n{LINES}',
    ],
    ids=["stray quotes", "open quote", "line break in the header"],
)
def test_file_with_ambiguous_record_boundaries_is_read_in_one_task(
    spark, tmp_path, caplog, text
):
    (tmp_path / "notes.csv").write_text(text)
    with open_extract(spark, str(tmp_path / "notes.csv")) as extract_df:
        assert "one task" in caplog.text
        assert_rows_equal(
            extract_df, read_extract(spark, str(tmp_path / "notes.csv"), multiLine=True)
        )


@pytest.mark.parametrize(
    "damaged", [f"id,note\n{LINES}cut\n", f"note,id\n{LINES}"], ids=["record", "header"]
)
def test_large_malformed_extract_is_rejected(spark, tmp_path, damaged):
    write_csv(tmp_path / "patients.csv" / "1.csv", [HEADER, *NOTES])
    (tmp_path / "patients.csv" / "2.csv").write_text(damaged)
    with pytest.raises(ExtractError, match="patients.csv"):
        ingest_extracts(spark, str(tmp_path), str(tmp_path / "store"))
