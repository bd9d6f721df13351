"""Test incremental updates of stored lab results and labels from incoming batches."""

from __future__ import annotations

import pytest

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    URINE,
    WEIGHT,
    at,
    encounter,
    reading,
    format_timestamp,
)
from wardline.plans.incremental import (
    CurrentLabResults,
    StoredLabels,
    update_and_report,
)
from wardline.plans.layers import Layers
from wardline.sources.raw import RawTables


def make_result_version(
    result_id: str,
    value: float,
    issued_hour: int | None,
    status: str | None = "final",
    hour: int = 0,
) -> dict:
    issued_at = None if issued_hour is None else format_timestamp(at(issued_hour))
    return reading(
        CREATININE, at(hour), value, id=result_id, issued=issued_at, status=status
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, folder_of, order
):
    batches = [
        [
            make_result_version("moved", 1.0, 1),
            make_result_version("withdrawn", 1.0, 1),
            make_result_version("tied", 2.0, 1),
            make_result_version("dated", 1.0, 1, None),
        ],
        [
            make_result_version("moved", 1.5, 2, "corrected", hour=100),
            make_result_version("withdrawn", 1.0, 2, "entered-in-error"),
            make_result_version("tied", 1.0, 1, None),
            make_result_version("dated", 3.0, None),
        ],
    ]
    results = CurrentLabResults(spark, str(tmp_path / "results"))
    for batch_index in order:
        results.apply(
            RawTables(spark, folder_of(labevents=batches[batch_index]))["labevents"]
        )
    expected = [("moved", at(100), 1.5), ("tied", at(0), 2.0), ("dated", at(0), 1.0)]
    assert_rows_equal(results.read().select("id", "charttime", "valuenum"), expected)


def test_late_arriving_data_recomputes_only_affected_stays(spark, tmp_path, folder_of):
    stays = [
        encounter(stay_id, stay_id, at(0), at(900))
        for stay_id in ("weight", "result", "volume", "untouched")
    ]
    initial_rows = {
        "chartevents": [reading(WEIGHT, at(0), 80, "volume")],
        "labevents": [
            reading(CREATININE, at(30), 2.0, who="result"),
            reading(CREATININE, at(800), 1.0, who="untouched"),
        ],
        "outputevents": [
            reading(URINE, at(10), 10, "weight"),
            reading(URINE, at(10), 10, "volume"),
        ],
    }
    late_rows = {
        "chartevents": [reading(WEIGHT, at(0), 80, "weight")],
        "labevents": [reading(CREATININE, at(1), 1.0, who="result")],
        "outputevents": [
            reading(URINE, at(9), 900, "volume"),
            reading(URINE, None, 1, "unknown"),
        ],
    }
    full_layers = Layers.open(
        spark,
        folder_of(
            encounters=stays,
            **{table: initial_rows[table] + late_rows[table] for table in late_rows},
        ),
    )
    late_tables = RawTables(spark, folder_of(**late_rows))

    labels = StoredLabels(spark, str(tmp_path / "labels"))
    labels.rebuild(Layers.open(spark, folder_of(encounters=stays, **initial_rows)))
    initial_files = set(labels.read().inputFiles())
    expected = [
        ("weight", 1, 1, 0, 1, None, at(10)),
        ("result", 1, 2, 0, 1, None, at(30)),
        ("volume", 1, 2, 1, 0, at(10), None),
        ("untouched", 1, 1, 0, 0, None, None),
        ("unknown", 0, 1, 0, 0, None, None),
    ]
    assert_rows_equal(update_and_report(labels, full_layers, late_tables), expected)
    assert len(initial_files & set(labels.read().inputFiles())) == 1

    labels.update(full_layers, late_tables)
    assert_rows_equal(labels.read(), full_layers.labels)


def test_update_reads_only_day_partitions_of_affected_stay(spark, tmp_path, folder_of):
    start_hours = {"early": 0, "late": 2400}
    stays = [
        encounter(stay_id, stay_id, at(start), at(start + 48))
        for stay_id, start in start_hours.items()
    ]
    initial_rows = {
        "chartevents": [reading(WEIGHT, None, 80, stay_id) for stay_id in start_hours],
        "labevents": [
            reading(CREATININE, at(start), 1.0, who=stay_id)
            for stay_id, start in start_hours.items()
        ],
        "outputevents": [
            reading(URINE, at(start + 700), 10, stay_id)
            for stay_id, start in start_hours.items()
        ],
    }
    late_row = reading(CREATININE, at(2424), 2.0, who="late")
    labels = StoredLabels(spark, str(tmp_path / "labels"))
    labels.rebuild(Layers.open(spark, folder_of(encounters=stays, **initial_rows)))

    # Corrupt the other stay's two day partitions so that reading them would fail.
    unaffected_files = {
        path: path.read_bytes()
        for path in sorted(tmp_path.glob("labels.readings/days1=7*/*.parquet"))[:2]
    }
    assert len(unaffected_files) == 2
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    labels.update(
        Layers.open(spark, folder_of(encounters=stays)),
        RawTables(spark, folder_of(labevents=[late_row])),
    )
    full_data_dir = folder_of(
        encounters=stays,
        **initial_rows | {"labevents": [*initial_rows["labevents"], late_row]},
    )
    assert_rows_equal(labels.read(), Layers.open(spark, full_data_dir).labels)


def test_incoming_rows_are_evaluated_only_once(spark, tmp_path, folder_of):
    layers = Layers.open(
        spark, folder_of(encounters=[encounter("s1", "p1", at(0), at(48))])
    )
    late_tables = RawTables(
        spark, folder_of(labevents=[reading(CREATININE, at(1), 1.0)])
    )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    incoming_tables = {
        table: late_tables[table] for table in ("chartevents", "outputevents")
    }
    labels = StoredLabels(spark, str(tmp_path / "labels"))
    labels.rebuild(layers)
    labels.update(
        layers,
        incoming_tables
        | {
            "labevents": late_tables["labevents"].mapInArrow(
                count_rows, late_tables["labevents"].schema
            )
        },
    )
    assert labels.read().count() == row_counter.value == 1
