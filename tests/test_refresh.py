"""Tests for ingestion, refresh and export, using CSV files generated by Python's csv writer."""

from __future__ import annotations

import csv
import gzip
import json
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    at,
    encounter,
    reading,
    write_csv,
    write_extracts,
    write_table,
)
from tests.shuffles import list_shuffle_files
from tests.test_silver import EXAMPLE
from wardline.cli import main
from wardline.definitions import NARROW_COMORBIDITIES, Definitions
from wardline.plans.bronze import (
    ExtractError,
    export_tables,
    ingest_extracts,
    with_zoned_times,
)
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.plans.refresh import refresh
from wardline.plans.rules import diagnosis_families
from wardline.plans.silver import silver_kdigo_labels, silver_layer_build
from wardline.sources.extracts import read_extract, write_extract
from wardline.sources.files import SharedPath
from wardline.sources.raw import RawTables
from wardline.sources.store import MissingInputError, TableStore
from wardline.studies.onset import aki_onset
from wardline.studies.severity import kdigo_stages

# Synthetic values that CSV readers are known to alter.
EDGE_CASE_CELLS = [
    "007",
    " padded ",
    "  ",
    "\ttab\t",
    "NULL",
    "null",
    "NaN",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "\n",
    "two\r\nmarks",
    "lone\rreturn",
    "#comment",
    "µmol 🩺",
    "\x00nul",
    "\ufeffmark",
    "id",
]


def example_without(excluded_table: str) -> dict:
    return {table: rows for table, rows in EXAMPLE.items() if table != excluded_table}


def test_ingest_preserves_values_and_reports_table_stats(spark, tmp_path):
    rows = [(cell, cell) for cell in EDGE_CASE_CELLS] * 2 + [
        ("id", "an extra.column"),
        ("x", None),
        (None, None),
    ]
    write_csv(tmp_path / "in" / "notes.csv", [("id", "an extra.column"), *rows])
    manifest = {"bronze_notes": "notes.csv", "bronze_absent": "absent.csv"}
    cells = [cell for row in rows for cell in row if cell]
    expected = [
        ("bronze_notes", "loaded", len(rows), 2, len(cells), sum(map(len, cells))),
        ("bronze_absent", "missing", None, None, None, None),
    ]
    for _ in range(2):
        report_df = ingest_extracts(
            spark, str(tmp_path / "in"), str(tmp_path / "store"), manifest
        )
        assert_rows_equal(
            TableStore(spark, str(tmp_path / "store")).read("bronze_notes"), rows
        )
        assert_rows_equal(report_df, expected)


def test_extracts_round_trip(spark, tmp_path):
    rows = [(cell, cell) for cell in [*EDGE_CASE_CELLS, None]]
    write_extract(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "parts")
    )
    assert_rows_equal(read_extract(spark, str(tmp_path / "parts")), rows)


def test_compressed_extracts_preserve_values_and_reduce_size(spark, tmp_path):
    rows = [(cell, cell) for cell in [*EDGE_CASE_CELLS, None]] * 200
    plain_dir = tmp_path / "none"
    gzip_dir = tmp_path / "gzip"
    for output_dir in (plain_dir, gzip_dir):
        write_extract(
            spark.createDataFrame(rows, "a string, b string").coalesce(1),
            str(output_dir),
            output_dir.name,
        )
    assert_rows_equal(read_extract(spark, str(gzip_dir)), rows)
    assert 5 * SharedPath(spark, gzip_dir).size() < SharedPath(spark, plain_dir).size()


def test_read_extract_handles_crlf_and_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffid,note\r\n1,"two\nlines"\r\n2,plain\r\n3,"a\r\nb"\r\n'.encode()
    )
    extract_df = read_extract(spark, str(tmp_path / "a.csv"))
    assert extract_df.columns == ["id", "note"]
    assert_rows_equal(
        extract_df, [("1", "two\nlines"), ("2", "plain"), ("3", "a\r\nb")]
    )


@pytest.mark.parametrize(
    "content", [b"id,note\r\n1,a\n2,b\r\n", b"id,note\n1,a,extra\n", b"id,note\n1\n"]
)
def test_read_extract_rejects_malformed_records_unless_permissive(
    spark, tmp_path, content
):
    """The malformed files are synthetic."""
    (tmp_path / "a.csv").write_bytes(content)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_extract(spark, str(tmp_path / "a.csv")).collect()
    assert (
        len(read_extract(spark, str(tmp_path / "a.csv"), mode="PERMISSIVE").collect())
        == 1
    )


def test_read_extract_keeps_unnamed_columns_and_rejects_mismatched_headers(
    spark, tmp_path
):
    write_csv(tmp_path / "indexed.csv", [("", "id"), ("0", "x")])
    assert_rows_equal(read_extract(spark, str(tmp_path / "indexed.csv")), [("0", "x")])

    write_csv(tmp_path / "parts" / "1.csv", [("a", "b"), ("1", "2")])
    write_csv(tmp_path / "parts" / "2.csv", [("b", "a"), ("2", "1")])
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_extract(spark, str(tmp_path / "parts")).collect()


def test_store_rejects_path_traversal_in_table_names(spark, tmp_path):
    for name in ("", "..", "a/b"):
        with pytest.raises(ValueError, match="no table name"):
            TableStore(spark, str(tmp_path)).path(name)


def test_malformed_extract_leaves_existing_table_intact(spark, tmp_path):
    """The damaged file is made up for the test."""
    dirs = (str(tmp_path / "in"), str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    write_csv(
        tmp_path / "in" / "patients.csv", [("id", "gender"), ("a", "F"), ("b", "M")]
    )
    ingest_extracts(spark, *dirs)
    write_csv(tmp_path / "in" / "patients.csv", [("id", "gender"), ("c", "F"), ("d",)])
    with pytest.raises(ExtractError, match="patients.csv"):
        ingest_extracts(spark, *dirs)
    assert_rows_equal(store.read("bronze_patients"), [("a", "F"), ("b", "M")])

    write_csv(tmp_path / "in" / "patients.csv", [("id", "gender")])
    ingest_extracts(spark, *dirs)
    assert store.read("bronze_patients").isEmpty() and store.root.children() == [
        "bronze_patients"
    ]


def test_replace_interrupted_during_swap_loses_no_data(spark, tmp_path, monkeypatch):
    def interrupt(*_: object) -> None:
        raise InterruptedError

    store = TableStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "move_to", interrupt)
        store.replace("numbers", spark.range(2))
    assert store.names() == ["numbers"] and store.read("numbers").count() == 2
    assert store.replace(
        "numbers", spark.range(3)
    ).count() == 3 and store.root.children() == ["numbers"]


@pytest.mark.parametrize(
    "odd_cell", ["plain", "line\nbreak", 'looks,"whole"\n7,"too"', "lone\rreturn"]
)
def test_large_file_is_split_only_without_multiline_values(
    spark, tmp_path, configure, caplog, odd_cell
):
    configure(files_maxPartitionBytes=2000)
    cells = [cell for cell in EDGE_CASE_CELLS if cell.splitlines() == [cell]] * 40 + [
        odd_cell
    ]
    rows = [(str(i), cell) for i, cell in enumerate(cells)]
    write_csv(tmp_path / "large.csv", [("id", "note"), *rows])
    extract_df = read_extract(spark, str(tmp_path / "large.csv"))
    assert_rows_equal(extract_df, rows)
    assert (
        (extract_df.rdd.getNumPartitions() > 3)
        == (odd_cell == "plain")
        == ("one task" not in caplog.text)
    )


@pytest.mark.parametrize(
    "part", ["labevents.parquet", "labevents.parquet/part.parquet"]
)
def test_labels_are_recomputed_when_source_parquet_changes(spark, tmp_path, part):
    labs = [reading(CREATININE, at(0), 1.0), reading(CREATININE, at(48), 3.0)]
    write_table(
        tmp_path / "encounters.parquet",
        "encounters",
        [encounter("s1", "p1", at(0), at(72))],
    )
    for table in ("chartevents", "outputevents"):
        write_table(tmp_path / f"{table}.parquet", table, [])
    write_table(tmp_path / part, "labevents", labs[:1])
    silver_kdigo_labels(spark, str(tmp_path), str(tmp_path))
    assert all(
        "silver_kdigo_labels" in path
        for path in Layers.open(spark, str(tmp_path)).labels.inputFiles()
    )

    write_table(tmp_path / part, "labevents", labs)
    assert_rows_equal(aki_onset(spark, str(tmp_path)).select("onset_time"), [(at(48),)])


@pytest.mark.parametrize("typed", [False, True])
def test_refresh_without_medications_writes_tables_matching_derived_layers(
    spark, tmp_path, folder_of, typed
):
    report_df = refresh(
        spark,
        write_extracts(tmp_path / "in", EXAMPLE),
        str(tmp_path / "store"),
        typed_times=typed,
    )
    assert {
        row.table_name: row.row_count
        for row in report_df.filter("layer = 'silver'").collect()
    } == dict(zip(SILVER_TABLES.values(), [3, 6, 6, 2, 11, 5, 3]))
    store = TableStore(spark, str(tmp_path / "store"))
    layers = Layers.open(spark, folder_of(**EXAMPLE))
    for attr_name, table_name in SILVER_TABLES.items():
        assert_rows_equal(store.read(table_name), getattr(layers, attr_name))


def test_refresh_fails_fast_on_missing_table_or_column(spark, tmp_path):
    extract_dir = write_extracts(tmp_path / "in", example_without("conditions"))
    write_csv(tmp_path / "in" / "patients.csv", [("id", "birthDate")])
    with pytest.raises(MissingInputError, match="patients.gender, conditions"):
        refresh(spark, extract_dir, str(tmp_path / "store"))
    assert TableStore(spark, str(tmp_path / "store")).names("silver_") == []


def test_interrupted_refresh_causes_no_stale_reads_and_can_be_rerun(
    spark, tmp_path, folder_of
):
    store_dir = str(tmp_path / "store")
    old_tables = EXAMPLE | {
        "labevents": [],
        "outputevents": EXAMPLE["outputevents"][:2],
    }
    new_extract_dir = write_extracts(
        tmp_path / "newer", example_without("outputevents")
    )
    expected = Layers.open(
        spark, folder_of(**EXAMPLE | {"outputevents": old_tables["outputevents"]})
    ).labels.collect()

    def interrupt(table: str) -> None:
        if table == "silver_creatinine":
            raise InterruptedError

    refresh(spark, write_extracts(tmp_path / "older", old_tables), store_dir)
    with pytest.raises(InterruptedError):
        refresh(spark, new_extract_dir, store_dir, on_stored=interrupt)
    assert TableStore(spark, store_dir).read("silver_kdigo_labels").count() == 2
    assert_rows_equal(Layers.open(spark, store_dir).labels, expected)

    report_df = refresh(spark, new_extract_dir, store_dir)
    assert_rows_equal(
        report_df.filter("status = 'kept'").select("table_name", "row_count"),
        [("bronze_outputevents", 2)],
    )
    labels_df = Layers.open(spark, store_dir).labels
    assert all("silver_kdigo_labels" in path for path in labels_df.inputFiles())
    assert_rows_equal(labels_df, expected)


def test_refresh_cleans_up_shuffle_files_after_each_table_write(
    spark, tmp_path, configure
):
    configure(autoBroadcastJoinThreshold=-1)
    initial_files = list_shuffle_files(spark)
    initial_conf = spark.conf.getAll
    leftover_counts = []

    def record_leftover_count() -> None:
        deadline = time.monotonic() + 5
        while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leftover_counts.append(len(list_shuffle_files(spark) - initial_files))

    def on_stored(table: str) -> None:
        if table in ("silver_creatinine", "silver_aki_baselines"):
            record_leftover_count()

    refresh(
        spark,
        write_extracts(tmp_path / "in", EXAMPLE),
        str(tmp_path / "store"),
        on_stored=on_stored,
    )
    record_leftover_count()
    assert leftover_counts == [0, 0, 0] and spark.conf.getAll == initial_conf


def test_store_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    for session, codec in ((spark, "zstd"), (snappy_session, "snappy")):
        stored_df = TableStore(session, str(tmp_path)).replace(
            "numbers", session.range(3, numPartitions=1)
        )
        assert [Path(part).suffixes for part in stored_df.inputFiles()] == [
            [f".{codec}", ".parquet"]
        ]


def test_export_strips_time_zones_and_includes_only_bronze_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    export_dir = tmp_path / "export"
    notes = [(" a ", "2150-03-01T10:00:00.000001-05:00"), ("", "unknown")]
    notes_df = spark.createDataFrame(notes, "id string, issued string")
    store.replace("bronze_notes", with_zoned_times(notes_df).coalesce(1))
    store.replace("bronze_plain", notes_df.select("id", "id").toDF("id", "again"))
    store.replace("silver_notes", notes_df)

    issued_utc = datetime(2150, 3, 1, 15, 0, 0, 1)
    for _ in range(2):
        report_df = export_tables(spark, str(store.root), str(export_dir))
        assert_rows_equal(
            report_df,
            [
                ("bronze_notes", 2, 2, 2, issued_utc, issued_utc),
                ("bronze_plain", 2, 2, 2, None, None),
            ],
        )
    (part,) = export_dir.glob("bronze_notes/*.csv")
    csv_rows = list(csv.reader(part.read_text().splitlines()))
    assert csv_rows == [
        ["id", "issued"],
        [" a ", "2150-03-01 15:00:00.000001"],
        ["", ""],
    ]


def test_cli_exports_typed_timestamps_in_utc(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "patients.csv",
        [("id", "deceasedDateTime"), ("007", "2150-03-01T23:00:00-05:00")],
    )
    assert (
        main(["ingest", str(tmp_path / "in"), str(tmp_path / "store"), "--typed-times"])
        == 0
    )
    assert main(["export", str(tmp_path / "store"), str(tmp_path / "export")]) == 0
    exported_df = read_extract(spark, str(tmp_path / "export" / "bronze_patients"))
    assert_rows_equal(exported_df, [("007", "2150-03-02 04:00:00.000000")])


def test_compressed_export_overwrites_uncompressed_export_with_same_content(
    spark, tmp_path
):
    dirs = str(tmp_path / "store"), str(tmp_path / "export")
    TableStore(spark, dirs[0]).replace(
        "bronze_numbers", spark.range(3, numPartitions=1)
    )
    assert main(["export", *dirs]) == 0
    (content,) = [
        part.read_bytes() for part in tmp_path.glob("export/bronze_numbers/part-*")
    ]
    assert main(["export", *dirs, "--compression", "gzip"]) == 0
    assert [
        gzip.decompress(part.read_bytes())
        for part in tmp_path.glob("export/bronze_numbers/part-*")
    ] == [content]


def test_large_multiline_export_is_read_back_in_multiple_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    export_dir = tmp_path / "export"
    store.replace(
        "bronze_notes",
        spark.range(250_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note"),
    )
    assert_rows_equal(
        export_tables(spark, str(store.root), str(export_dir)),
        [("bronze_notes", 250_000, 2, 500_000, None, None)],
    )
    partition_ids_df = read_extract(spark, str(export_dir / "bronze_notes")).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )
        < 250_000
    )


def test_export_of_missing_store_writes_nothing(spark, tmp_path, caplog):
    assert export_tables(
        spark, str(tmp_path / "absent"), str(tmp_path / "export")
    ).isEmpty()
    assert "nothing is exported" in caplog.text
    assert not list(tmp_path.iterdir())


def test_export_refuses_to_overwrite_the_store(spark, tmp_path):
    with pytest.raises(ValueError, match="overwrite"):
        export_tables(spark, str(tmp_path), f"file:{tmp_path}/")


def test_definitions_json_round_trip():
    definitions = Definitions(
        urine_items=("1",),
        urine_span=timedelta(minutes=90),
        comorbidities=NARROW_COMORBIDITIES,
    )
    assert Definitions.from_json(definitions.to_json()) == definitions


def test_jobs_use_definitions_persisted_in_store(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    definitions_path = tmp_path / "definitions.json"
    extract_dir = write_extracts(tmp_path / "in", EXAMPLE)
    definitions_path.write_text(json.dumps({"spike_span": 24, "ratio_threshold": 1.9}))

    assert (
        main(
            ["refresh", extract_dir, store_dir, "--definitions", str(definitions_path)]
        )
        == 0
    )
    assert kdigo_stages(spark, store_dir).filter("creatinine_stage > 0").isEmpty()
    assert main(["derive", store_dir, "--narrow-comorbidities"]) == 0
    silver_layer_build(spark, store_dir, store_dir)
    expected = Definitions(
        spike_span=timedelta(hours=24),
        ratio_threshold=1.9,
        comorbidities=NARROW_COMORBIDITIES,
    )
    assert Layers.open(spark, store_dir).definitions == expected

    definitions_path.write_text("{}")
    assert main(["derive", store_dir, "--definitions", str(definitions_path)]) == 0
    assert kdigo_stages(spark, store_dir).filter("creatinine_stage > 0").count() == 2


def test_rule_tables_can_be_loaded_from_csv(spark, tmp_path):
    extract_dir = write_extracts(tmp_path / "in", EXAMPLE)
    rules = [
        ("rule_id", "family", "system_suffix", "code_prefix"),
        ("1", "sepsis", "icd9", "038"),
    ]
    write_csv(tmp_path / "in" / "rules.csv", rules)
    manifest = {
        "bronze_conditions": "conditions.csv",
        "bronze_diagnosis_rules": "rules.csv",
    }
    ingest_extracts(spark, extract_dir, str(tmp_path / "store"), manifest)
    assert_rows_equal(
        diagnosis_families(spark, str(tmp_path / "store")), [("p2", "sepsis", 1, None)]
    )


def test_ingest_lines_assigns_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure(files_maxPartitionBytes=500)
    files = {
        "long.csv": ["id", *map(str, range(1000)), "", "last"],
        "short.csv": ["code"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    assert main(["ingest-lines", str(tmp_path / "in"), str(tmp_path / "store")]) == 0
    expected = [
        (name, *numbered_line)
        for name, lines in files.items()
        for numbered_line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        RawTables(spark, str(tmp_path / "store"))["extract_lines"], expected
    )


def test_cli_end_to_end(spark, tmp_path, capsys):
    extract_dir = write_extracts(tmp_path / "in", EXAMPLE)
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "output"
    manifest_path = tmp_path / "manifest.json"
    manifest_path.write_text(
        json.dumps({f"bronze_{table}": f"{table}.csv" for table in EXAMPLE})
    )

    assert main(["derive", store_dir]) == 1
    assert (
        main(
            [
                "ingest",
                extract_dir,
                store_dir,
                "--manifest",
                str(manifest_path),
                "--csv-option",
                "multiLine=false",
            ]
        )
        == 0
    )
    assert main(["derive", store_dir, "--narrow-comorbidities"]) == 0
    assert (
        Layers.open(spark, store_dir)
        .comorbidities.filter("history_sepsis = 1")
        .isEmpty()
    )

    assert main(["run", "aki_onset", store_dir, str(output_dir)]) == 0
    onsets_df = spark.read.parquet(str(output_dir / "aki_onset")).select(
        "stay_id", "label_rows", "onset_cause"
    )
    assert_rows_equal(
        onsets_df, [("s1", 4, "urine"), ("s2", 3, "creatinine"), ("s3", 0, None)]
    )

    assert main(["export", store_dir, str(output_dir), "--prefix", "silver_st"]) == 0
    assert list(Path(output_dir, "silver_stays").glob("*.csv"))
    assert main(["list"]) == 0
    assert "run aki_onset: Tell for every stay" in capsys.readouterr().out
