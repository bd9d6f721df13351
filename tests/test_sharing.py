"""Tests for pseudonymized releases, cohort extracts and erasure. The patients and the secret are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from datetime import timedelta

import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.records import (
    CREATININE,
    URINE,
    WEIGHT,
    at,
    encounter,
    make_reference,
    patient,
    reading,
    write_csv,
    write_extracts,
)
from tests.shuffles import shuffled
from wardline.cli import main
from wardline.plans.layers import SILVER_TABLES, Layers
from wardline.plans.refresh import refresh
from wardline.sharing.cohort import extract_cohort, study_cohort_extract
from wardline.sharing.erasure import erase_patients
from wardline.sharing.records import PatientRecords
from wardline.sharing.release import SECRET_VARIABLE, pseudonymized_release
from wardline.sources.raw import RawTables
from wardline.sources.store import MissingInputError, TableStore

WARD_TABLES = {
    "patients": [
        patient("injured", born="2040-01-01"),
        patient("alias", link=f"[{make_reference('Patient', 'injured')}]"),
        patient("other", born=None),
    ],
    "encounters": [
        *(
            encounter(f"stay-{patient_id}", patient_id, at(0), at(48))
            for patient_id in ("injured", "alias", "other")
        ),
        encounter("stay-nobody", None, at(0), at(48)),
    ],
    "conditions": [],
    "chartevents": [
        reading(WEIGHT, at(0), kg, "stay-other", patient_id)
        for kg, patient_id in ((60, "other"), (80, "alias"))
    ],
    "labevents": [
        reading(CREATININE, at(hour), value, who="injured")
        for hour, value in ((0, 1), (9, 2), (9, 2))
    ],
    "outputevents": [
        reading(URINE, at(1), 90, f"stay-{suffix}")
        for suffix in ("injured", "other", "nobody")
    ],
}


def digest(namespace: str, value: str) -> str:
    return hashlib.sha256(f"made-up:{namespace}:{value}".encode()).hexdigest()


def test_release_pseudonymizes_ids_and_preserves_intervals(spark, tmp_path, folder_of):
    stays_df = pseudonymized_release(
        spark, folder_of(**WARD_TABLES), str(tmp_path), secret="made-up"
    )
    date_shift = timedelta(days=1 + int(digest("shift", "injured")[:8], 16) % 365)
    hashed_ids = digest("stay", "stay-injured"), digest("patient", "injured")
    assert (
        *hashed_ids,
        90,
        at(0) - date_shift,
        at(48) - date_shift,
        4,
        0,
        at(9) - date_shift,
    ) in collect_sorted_rows(stays_df)
    assert_rows_equal(stays_df.select("age"), [(90,), (70,), (None,)])

    release_store = TableStore(spark, str(tmp_path))
    assert release_store.names() == sorted(SILVER_TABLES.values())
    content = str(
        [
            collect_sorted_rows(release_store.read(table))
            for table in release_store.names()
        ]
    )
    assert not any(
        text in content
        for text in ("injured", "other", "stay-", "made-up", "2150, 3, 6")
    )


def test_persisted_release_requires_secret_and_separate_output_dir(
    spark, tmp_path, folder_of, monkeypatch
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    input_dir = folder_of(**WARD_TABLES)
    with pytest.raises(MissingInputError, match=SECRET_VARIABLE):
        pseudonymized_release(spark, input_dir, str(tmp_path))
    with pytest.raises(ValueError, match="overwrite"):
        pseudonymized_release(spark, input_dir, input_dir, secret="made-up")


def test_refresh_from_cohort_extract_reproduces_labels(spark, tmp_path, folder_of):
    input_dir = folder_of(**WARD_TABLES)
    study_cohort_extract(spark, input_dir, str(tmp_path / "extracts"))
    refresh(spark, str(tmp_path / "extracts"), str(tmp_path / "store"))
    expected_df = Layers.open(spark, input_dir).labels.filter(
        "stay_id = 'stay-injured'"
    )
    assert_rows_equal(Layers.open(spark, str(tmp_path / "store")).labels, expected_df)


def test_erasure_cascades_to_linked_records_across_stays_and_is_idempotent(
    spark, tmp_path
):
    store_dir = str(tmp_path / "store")
    refresh(spark, write_extracts(tmp_path / "in", WARD_TABLES), store_dir)
    initial_dirs = TableStore(spark, store_dir).root.children()
    write_csv(tmp_path / "request.csv", [("patient_id",), ("injured",)])
    assert main(["erase", store_dir, str(tmp_path / "request.csv")]) == 0

    stays_df = Layers.open(spark, store_dir).stays
    assert_rows_equal(
        stays_df.select("stay_id", "admission_weight"),
        [("stay-other", 60.0), ("stay-nobody", None)],
    )
    assert_rows_equal(
        RawTables(spark, store_dir)["patients"].select("id"), [("other",)]
    )
    assert (
        RawTables(spark, store_dir)["outputevents"].count() == 2
        and TableStore(spark, store_dir).root.children() == initial_dirs
    )
    rerun_report_df = erase_patients(
        spark, store_dir, spark.sql("SELECT 'injured' AS patient_id")
    )
    assert (
        rerun_report_df.count() == 13
        and rerun_report_df.filter("rows_before != rows_after").isEmpty()
    )


def test_cohort_extract_caps_rows_per_compressed_file_for_skewed_patient(
    spark, tmp_path, folder_of
):
    raw = RawTables(
        spark,
        folder_of(
            chartevents=[reading(WEIGHT, at(0), 80, valuestring="two\nlines")] * 150_000
        ),
    )
    report_df = extract_cohort(
        raw, spark.sql("SELECT 'p1' AS patient_id"), str(tmp_path)
    )
    assert_rows_equal(
        report_df.filter("row_count > 0").select("table_name", "row_count"),
        [("chartevents", 150_000)],
    )
    rows_per_file = [
        gzip.decompress(part.read_bytes()).count(b"two\n")
        for part in tmp_path.glob("chartevents.csv/part-*")
    ]
    assert max(rows_per_file) == 100_000


@pytest.mark.parametrize("ids", ["few", "many", "too many to sieve well"])
def test_patient_filter_is_exact_and_shuffles_only_candidate_matches(
    spark, folder_of, configure, monkeypatch, ids
):
    configure(autoBroadcastJoinThreshold=-1)
    if ids != "few":
        monkeypatch.setattr("wardline.sharing.records.MAX_BROADCAST_BYTES", 0)
    if ids == "too many to sieve well":
        monkeypatch.setattr("wardline.operators.sieve.SIEVE_WORDS", 4)
    id_pairs = [
        *((f"s{i * 7 % 300}", f"p{i}") for i in range(300)),
        (None, None),
        ("s1", None),
        ("", ""),
    ]
    chart_events = [
        reading(
            WEIGHT,
            at(0),
            80,
            *pair,
            id=str(pair),
            valuestring=hashlib.shake_128(bytes(i)).hexdigest(2000),
        )
        for i, pair in enumerate(id_pairs)
    ] * 2
    stays = [encounter(f"s{i}", f"p{i}", at(0), at(9)) for i in range(300)]
    raw = RawTables(spark, folder_of(encounters=stays, chartevents=chart_events))
    records = PatientRecords(
        spark.range(100).selectExpr("concat('p', id) AS patient_id"), raw["encounters"]
    )
    target_ids = {f"{prefix}{i}" for prefix in "sp" for i in range(100)}
    matched_ids = {str(pair) for pair in id_pairs if target_ids.intersection(pair)}
    rows = raw["chartevents"].collect()

    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            records.within("chartevents", raw["chartevents"]),
            [row for row in rows if row.id in matched_ids],
        )
        assert_rows_equal(
            records.outside("chartevents", raw["chartevents"]),
            [row for row in rows if row.id not in matched_ids],
        )
    assert (shuffle_metrics["bytes"] < 200 * len(chart_events)) == (
        ids in ("few", "many")
    )
