"""Tests for the streaming jobs with daily partitions. Each delivery is processed by a new job instance."""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    HEART_RATE,
    UREA,
    URINE,
    at,
    generate_edge_case_tables,
    condition,
    to_csv_rows,
    make_reference,
    reading,
    format_timestamp,
    write_csv,
    write_table,
)
from tests.shuffles import shuffled
from wardline.cli import main
from wardline.plans.labels import by_creatinine, by_urine
from wardline.plans.layers import Layers
from wardline.streaming.alerts import CreatinineAlerts, UrineAlerts
from wardline.streaming.base import StreamJob, StreamSettings
from wardline.streaming.followup import DoseFollowUp
from wardline.streaming.ingest import ChartIngest
from wardline.streaming.summaries import (
    ComorbidityFlags,
    LatestVitals,
    MonitoringSessions,
    VitalWindows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per table to the inbox, runs a job on pending input and returns its result."""
    settings = StreamSettings(str(tmp_path / "inbox"), str(tmp_path / "tables"))
    file_counter = itertools.count()
    default_stays_df = spark.createDataFrame(
        [("s1", "p1", at(0), at(400), 80.0)],
        "stay_id string, patient_id string, intime timestamp_ntz, outtime timestamp_ntz, admission_weight double",
    )

    def run_job(
        job_cls: type[StreamJob],
        stays_df: DataFrame = default_stays_df,
        **tables: Sequence[dict],
    ) -> DataFrame:
        for table, records in tables.items():
            write_table(
                tmp_path / "inbox" / table / f"{next(file_counter)}.parquet",
                table,
                records,
            )
        job = (
            job_cls(spark, settings, stays_df)
            if job_cls.needs_stays
            else job_cls(spark, settings)
        )
        job.catch_up()
        return job.result()

    return run_job


def test_chart_ingest_deduplicates_on_full_row_not_id(deliver):
    record = reading(HEART_RATE, at(0), 80)
    null_time_record = reading(HEART_RATE, None, 80)
    deliver(ChartIngest, chartevents=[record, record, null_time_record])
    stored_df = deliver(
        ChartIngest,
        chartevents=[record, null_time_record, record | {"valuestring": ""}],
    )
    expected = [
        (format_timestamp(at(0)), None),
        (format_timestamp(at(0)), ""),
        (None, None),
    ]
    assert_rows_equal(stored_df.select("effectivedatetime", "valuestring"), expected)


def test_chart_ingest_has_low_storage_overhead(deliver, tmp_path):
    records = [reading(HEART_RATE, at(0), 80, id=str(i)) for i in range(20_000)]
    assert deliver(ChartIngest, chartevents=records + records[:200]).count() == len(
        records
    )
    assert sum(
        file.stat().st_size for file in tmp_path.glob("tables/**/*.parquet")
    ) < 16 * len(records)


def test_chart_ingest_keeps_distinct_records_on_hash_collision(deliver):
    """Spark's hash skips nulls, so rows collide if they differ only in which column holds the value."""
    colliding_records = [{"id": "r", "subject": "x"}, {"id": "r", "encounter": "x"}]
    deliver(ChartIngest, chartevents=colliding_records[:1])
    assert_rows_equal(
        deliver(ChartIngest, chartevents=colliding_records).select(
            "subject", "encounter"
        ),
        [("x", None), (None, "x")],
    )


def test_late_charted_readings_are_not_written_to_earlier_partitions(deliver):
    late_readings = [
        reading(HEART_RATE, at(24 * day), 80, issued=format_timestamp(at(24 * 30)))
        for day in range(30)
    ]
    stored_df = deliver(ChartIngest, chartevents=late_readings[:20])
    assert len({file.rpartition("/")[0] for file in stored_df.inputFiles()}) == 1
    assert deliver(ChartIngest, chartevents=late_readings[10:]).count() == 30


def test_late_creatinine_creates_updates_and_retracts_subsequent_alerts(deliver):
    assert deliver(
        CreatinineAlerts, labevents=[reading(CREATININE, at(200), 1.5)]
    ).isEmpty()
    alerts_df = deliver(CreatinineAlerts, labevents=[reading(CREATININE, at(32), 1.0)])
    assert_rows_equal(alerts_df, [("s1", at(200), 1.5, 1.5, 1.0, False, True)])
    alerts_df = deliver(CreatinineAlerts, labevents=[reading(CREATININE, at(100), 0.5)])
    assert_rows_equal(alerts_df, [("s1", at(200), 1.5, 1.5, 0.5, False, True)])
    assert deliver(
        CreatinineAlerts, labevents=[reading(CREATININE, at(101), 0)]
    ).isEmpty()


def test_alert_retracted_by_late_urine_volume_is_not_restored_by_same_day_reading(
    deliver,
):
    assert_rows_equal(
        deliver(UrineAlerts, outputevents=[reading(URINE, at(25), 120, "s1")]),
        [("s1", at(25), 120.0, 0.25)],
    )
    assert deliver(
        UrineAlerts, outputevents=[reading(URINE, at(19), 240, "s1")]
    ).isEmpty()
    assert deliver(
        UrineAlerts, outputevents=[reading(URINE, at(40), 500, "s1")]
    ).isEmpty()


@pytest.mark.parametrize(
    ("kind", "table", "positive"),
    [
        (CreatinineAlerts, "labevents", by_creatinine),
        (UrineAlerts, "outputevents", by_urine),
    ],
)
def test_alerts_match_positive_batch_labels_for_out_of_order_input(
    spark, deliver, awkward_folder, kind, table, positive
):
    layers = Layers.open(spark, awkward_folder).hold("stays")
    records = generate_edge_case_tables(seed=1)[table]
    random.Random(2).shuffle(records)
    for batch in (records[60:], records[10:60], records[:10]):
        alerts_df = deliver(kind, layers.stays, **{table: batch})
    key_cols = ["stay_id", "charttime"]
    assert_rows_equal(
        alerts_df.select(*key_cols).distinct(),
        layers.labels.filter(positive()).select(*key_cols).distinct(),
    )


def test_reading_is_counted_in_three_sliding_windows_even_if_late(deliver):
    deliver(VitalWindows, chartevents=[reading(HEART_RATE, at(26), 90, "s1")])
    windows_df = deliver(
        VitalWindows, chartevents=[reading(HEART_RATE, at(26, -1), 60, "s1")] * 2
    )
    expected = [
        (20, 2, 60, 60, 60),
        (22, 3, 70, 60, 90),
        (24, 3, 70, 60, 90),
        (26, 1, 90, 90, 90),
    ]
    assert_rows_equal(
        windows_df,
        [("s1", "heart_rate", at(hour), *aggregates) for hour, *aggregates in expected],
    )


def test_vital_windows_shuffle_keys_per_day_not_per_window(spark, deliver):
    stay_ids = [random.Random(seed).randbytes(100).hex() for seed in range(1000)]
    records = [
        reading(HEART_RATE, at(hour), 80, stay_id)
        for hour in range(4, 24, 2)
        for stay_id in stay_ids
    ]
    with shuffled(spark) as shuffle_metrics:
        windows_df = deliver(VitalWindows, chartevents=records)
    assert_rows_equal(
        windows_df.selectExpr("count(*)", "sum(readings)"),
        [(12 * len(stay_ids), 3 * len(records))],
    )
    assert shuffle_metrics["bytes"] < 6 * sum(map(len, stay_ids))


def test_late_reading_merges_two_sessions(deliver):
    heart_rates = [
        reading(HEART_RATE, time, 80, "s1") for time in (at(22), at(26), at(28, 1))
    ]
    assert deliver(MonitoringSessions, chartevents=heart_rates).count() == 3
    sessions_df = deliver(
        MonitoringSessions, chartevents=[reading(HEART_RATE, at(24), 80, "s1")]
    )
    assert_rows_equal(
        sessions_df, [("s1", at(22), at(26), 3), ("s1", at(28, 1), at(28, 1), 1)]
    )


def test_latest_vitals_use_event_time_not_arrival_order(deliver):
    deliver(
        LatestVitals,
        chartevents=[reading(HEART_RATE, at(50), 80, "s1")],
        labevents=[reading(UREA, at(1), 20)],
    )
    late_readings = [
        reading(HEART_RATE, at(2), 60, "s1"),
        reading(HEART_RATE, at(50), 75, "s1"),
    ]
    latest_df = deliver(
        LatestVitals, chartevents=late_readings, labevents=[reading(UREA, at(70), 30)]
    )
    assert_rows_equal(
        latest_df, [("s1", "heart_rate", at(50), 75.0), ("s1", "bun", at(70), 30.0)]
    )


def test_doses_join_to_lab_results_regardless_of_arrival_order(deliver):
    def make_dose(dose_id: str, hour: int) -> dict:
        return {
            "id": dose_id,
            "subject": make_reference("Patient", "p1"),
            "effectivedatetime": format_timestamp(at(hour)),
        }

    followup_df = deliver(
        DoseFollowUp,
        medications=[make_dose("a", 0)] * 2,
        labevents=[reading(CREATININE, at(0), 1.0)],
    )
    assert_rows_equal(followup_df.select("dose_id", "creatinine"), [("a", None)] * 2)
    new_doses = [make_dose("b", -1), make_dose("c", 48)]
    followup_df = deliver(
        DoseFollowUp,
        medications=new_doses,
        labevents=[reading(CREATININE, at(48), 2.0)],
    )
    assert_rows_equal(
        followup_df.select("dose_id", "creatinine"),
        [("a", 2.0), ("a", 2.0), ("b", 1.0), ("c", None)],
    )


def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(deliver):
    class FailAfterWriteJob(ComorbidityFlags):
        def apply(self, batch_df: DataFrame, batch_id: int) -> None:
            super().apply(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver(
            FailAfterWriteJob,
            conditions=[condition("p1", "icd9", "585"), condition(None, "icd9", "428")],
        )
    flags_df = deliver(
        ComorbidityFlags,
        conditions=[condition("p1", "icd9", "486"), condition(None, "icd9", "571")],
    )
    assert_rows_equal(
        flags_df, [("p1", 2, 1, 0, 0, 0, 0, 0), (None, 2, 0, 0, 1, 0, 0, 1)]
    )


def test_batch_without_relevant_rows_is_a_noop(deliver):
    assert deliver(UrineAlerts, outputevents=[reading("1", at(9), 0, "s1")]).isEmpty()
    assert deliver(MonitoringSessions, chartevents=[]).isEmpty()


def test_cli_streams_csv_files(spark, tmp_path):
    csv_rows = to_csv_rows("conditions", [condition("p1", "icd9", "585")])
    for i in range(2):
        write_csv(tmp_path / "inbox" / "conditions" / f"{i}.csv", csv_rows)
    dirs = [str(tmp_path / "inbox"), str(tmp_path / "tables")]
    assert (
        main(
            [
                "stream",
                "comorbidity_flags",
                *dirs,
                "--format",
                "csv",
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    flags_df = spark.read.parquet(
        str(tmp_path / "tables" / "comorbidity_flags" / "flags")
    )
    assert_rows_equal(
        flags_df.select("patient_id", "condition_rows", "history_ckd"), [("p1", 2, 1)]
    )
