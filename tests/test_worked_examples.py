"""Test jobs against expected rows calculated by hand from their specifications. All patient data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    HEART_RATE,
    PRESSURE,
    UREA,
    URINE,
    at,
    condition,
    encounter,
    patient,
    reading,
    format_timestamp,
)
from tests.test_scaling import get_query_plan
from wardline.features import course
from wardline.features.admission import baseline_kidney_function
from wardline.features.vitals import hypotension_burden
from wardline.plans.layers import Layers
from wardline.quality.catalog import code_catalog
from wardline.quality.derivation import silver_reconciliation
from wardline.quality.profile import item_monthly_drift, nested_key_profile
from wardline.sources.store import TableStore
from wardline.studies.cohorts import aki_free_survival
from wardline.studies.onset import aki_recovery
from wardline.studies.severity import outcomes_by_stage


def make_stay_tables(
    **stays: tuple[float, list[tuple[float, float]]],
) -> dict[str, list[dict]]:
    """Build raw tables for stays starting at hour 0, each given as (length in hours, [(hour, creatinine), ...])."""
    results = [
        (stay_id, *result)
        for stay_id, (_, series) in stays.items()
        for result in series
    ]
    return {
        "encounters": [
            encounter(stay_id, stay_id, at(0), at(hours))
            for stay_id, (hours, _) in stays.items()
        ],
        "labevents": [
            reading(CREATININE, at(hour), value, who=stay_id)
            for stay_id, hour, value in results
        ],
    }


def test_drift_is_detected_in_both_directions_at_any_magnitude(spark, folder_of):
    monthly_values = {
        "down": [5.0] * 11 + [1.0],
        "up": [5.0] * 11 + [25.0],
        "tiny": [1e-6] * 6 + [1e-4] * 6,
        "close": [1.0] * 6 + [1.000001] * 6,
        "steady": [5.0] * 12,
    }
    expected = {
        "down": [1 / 12] * 11 + [11 / 12],
        "tiny": [0.5] * 12,
        "steady": [0.0] * 12,
    }
    expected |= {"up": expected["down"], "close": expected["tiny"]}
    labs = [
        reading(item, datetime(2150, month, 15), value)
        for item, values in monthly_values.items()
        for month, value in enumerate(values, 1)
    ]
    drift = item_monthly_drift(spark, folder_of(labevents=labs * 3))
    assert_rows_equal(
        drift.selectExpr("item_code", "month(chart_month)", "readings", "drift"),
        [
            (item, month, 3, score)
            for item, scores in expected.items()
            for month, score in enumerate(scores, 1)
        ],
    )


def test_nested_keys_are_counted_by_value_type(spark, folder_of):
    cells = ["{'value': -1.5, 'unit': \"o'z\"}"] * 2 + [
        "[{'value': '7', 'low': None, 'ok': True, 'more': {'value': "
    ]
    labs = [{"id": "'plain': 1", "valuequantity": cell} for cell in cells]
    expected = [
        ("value", "number", 2),
        ("value", "text", 1),
        ("value", "other", 1),
        ("unit", "text", 2),
        ("low", "null", 1),
        ("ok", "boolean", 1),
        ("more", "nested", 1),
    ]
    profile = nested_key_profile(spark, folder_of(labevents=labs))
    assert_rows_equal(
        profile, [("labevents", "valuequantity", *row) for row in expected]
    )


def test_catalog_counts_each_row_once_and_picks_most_frequent_display_name(
    spark, folder_of
):
    duplicate_code = "{'coding': [{'code': 7, 'display': \"Z's\"}, {'display': \"Z's\", 'code': '7'}]}"
    two_systems = "{'coding': [{'code': '7', 'display': 'A'}, {'system': 'x', 'code': '7', 'display': None}]}"
    edge_cases = [
        "{'code': '8', 'display': 'b'}",
        "{'code': '8', 'display': 'B'}",
        "{'coding': [{'code': '9'",
        None,
    ]
    labs = [
        {"id": "r", "code": cell} for cell in (duplicate_code, two_systems, *edge_cases)
    ]
    expected = [(None, "7", "Z's", 2), ("x", "7", None, 1), (None, "8", "B", 2)]
    assert_rows_equal(
        code_catalog(spark, folder_of(labevents=labs)),
        [("labevents", *row) for row in expected],
    )


def test_baseline_kidney_function_matches_ckd_epi_equation(spark, folder_of):
    baselines = {
        "woman": 0.7,
        "man": 1.8,
        "coded": 1.8,
        "low": 0.45,
        "child": 0.7,
        "unknown": 0.7,
    }
    data_dir = folder_of(
        **make_stay_tables(
            **{name: (48, [(1, value), (9, 9.0)]) for name, value in baselines.items()}
        ),
        patients=[
            patient("woman", "F", "2100-01-01"),
            *(patient(name, "M", "2080-01-01") for name in ("man", "coded", "low")),
            patient("child", "F", "2140-01-01"),
            patient("unknown", "unknown", "2100-01-01"),
        ],
        conditions=[
            condition("coded", "icd10", "N183", at(-1)),
            condition("man", "icd10", "N183", at(1)),
        ],
    )
    result = baseline_kidney_function(spark, data_dir)
    expected = [
        ("woman", 105, "G1", False),
        ("man", 40, "G3b", True),
        ("coded", 40, "G3b", False),
        ("low", 113, "G1", False),
        ("child", None, None, False),
        ("unknown", None, None, False),
    ]
    assert_rows_equal(
        result.selectExpr(
            "stay_id", "round(filtration_rate)", "category", "uncoded_impairment"
        ),
        expected,
    )


def test_recovery_requires_all_subsequent_results_to_be_low(spark, folder_of):
    tables = make_stay_tables(
        relapsing=(
            99,
            [
                (0, 1.0),
                (10, 3.0),
                (15, 3.0),
                (20, 1.25),
                (30, 1.5),
                (40, 1.25),
                (50, 1.0),
            ],
        ),
        tied=(99, [(0, 1.0), (10, 2.0), (20, 1.0), (20, 1.75)]),
        mild=(99, [(0, 1.0), (10, 1.375), (20, 1.25)]),
        sound=(99, [(0, 1.0), (10, 1.125)]),
        no_baseline=(99, [(30, 1.0), (40, 2.0)]),
    )
    expected = [
        ("relapsing", 1.0, 3.0, at(10), at(40), 1.0),
        ("tied", 1.0, 2.0, at(10), None, 1.75),
        ("mild", 1.0, 1.375, at(10), at(20), 1.25),
    ]
    assert_rows_equal(aki_recovery(spark, folder_of(**tables)), expected)


def test_survival_rounds_hours_up_and_keeps_censored_stays_at_risk_in_their_last_hour(
    spark, folder_of
):
    tables = make_stay_tables(
        early=(99, [(0, 1.0), (1.5, 2.0)]),
        left=(2, [(0, 1.0)]),
        later=(99, [(0, 1.0), (5, 2.0)]),
        last=(9, [(0, 1.0)]),
        chronic=(99, [(-1, 1.0), (0, 2.0)]),
        unlabelled=(99, []),
    )
    expected = [
        (0, 2, 4, 1, 1, 0.75),
        (0, 5, 2, 1, 0, 0.375),
        (0, 9, 1, 0, 1, 0.375),
        (1, 0, 1, 1, 0, 0.0),
    ]
    data_dir = folder_of(**tables, conditions=[condition("chronic", "icd9", "5859")])
    assert_rows_equal(aki_free_survival(spark, data_dir), expected)


def test_outcomes_include_day_30_and_count_each_stay_once(spark, folder_of):
    tables = make_stay_tables(
        a=(10, [(0, 1.0)]), b=(15, [(0, 1.0)]), c=(48, [(0, 1.0), (5, 2.0), (9, 1.0)])
    )
    readmissions = [
        ("a", at(10 + 720)),
        ("a", at(100)),
        ("b", at(15 + 720, 1)),
        ("c", at(48)),
    ]
    tables["encounters"] += [
        encounter(f"again{n}", patient_id, start, None)
        for n, (patient_id, start) in enumerate(readmissions)
    ]
    deaths = {"a": at(720), "b": at(720, 1), "c": at(0, -1)}
    data_dir = folder_of(
        **tables,
        patients=[
            patient(patient_id, deceaseddatetime=format_timestamp(time))
            for patient_id, time in deaths.items()
        ],
    )
    assert_rows_equal(
        outcomes_by_stage(spark, data_dir), [(0, 2, 12.5, 1, 1), (2, 1, 48.0, 0, 0)]
    )


def test_pressure_is_forward_filled_for_at_most_two_hours(spark, folder_of):
    pressures = [
        ("a", -1, 10),
        ("a", 0, 90),
        ("a", 0, 55),
        ("a", 0, 55),
        ("a", 1, 65),
        ("a", 9.5, 45),
        ("b", 10, 50),
    ]
    data_dir = folder_of(
        encounters=[encounter(stay_id, stay_id, at(0), at(10)) for stay_id in "abc"],
        chartevents=[
            reading(PRESSURE, at(hour), value, stay_id, who=stay_id)
            for stay_id, hour, value in pressures
        ],
    )
    mean = (55 * 60 + 65 * 120 + 45 * 30) / 210
    assert_rows_equal(
        hypotension_burden(spark, data_dir),
        [("a", 210, 90, 10 * 60 + 20 * 30, mean), ("b", 0, 0, 0, None)],
    )


def test_course_feature_lookback_crosses_block_boundary(spark, folder_of):
    boundary = course.STEPS_PER_BLOCK
    heart_rates = [
        reading(HEART_RATE, at(6 * step), value, "s1")
        for step, value in ((boundary - 1, 60), (boundary, 100))
    ]
    layers = Layers.open(
        spark,
        folder_of(
            encounters=[encounter("s1", "p1", at(0), at(10**5))],
            chartevents=heart_rates,
        ),
    )
    time_points = layers.periods.selectExpr(
        "stay_id",
        "intime",
        f"explode(array({boundary - 1}L, {boundary}L, {boundary + 3}L)) step",
    )
    features = course.with_course_features(time_points, layers).select(
        "step", "heart_rate_mean_24h"
    )
    assert_rows_equal(
        features, [(boundary - 1, 60), (boundary, 80), (boundary + 3, 100)]
    )


def test_reconciliation_accounts_for_every_reading_in_one_scan(spark, folder_of):
    data_dir = folder_of(
        encounters=[
            encounter("s1", "p1", at(0), at(48)),
            encounter("s2", "p1", at(72), at(96)),
            encounter("", "p2", at(0), at(48)),
        ],
        labevents=[
            *[reading(CREATININE, at(1), 1.0)] * 2,
            reading(CREATININE, at(500), 1.0),
            reading(CREATININE, at(1), None),
            reading(UREA, at(80), 20),
        ],
        chartevents=[
            reading(HEART_RATE, at(1), 80, "s1"),
            reading(HEART_RATE, None, 80, "s1"),
            reading(HEART_RATE, at(1), 80, ""),
            reading(HEART_RATE, at(1), 80, who="p2"),
            reading(HEART_RATE, at(1), 80, code=None),
        ],
        outputevents=[reading(URINE, at(1), 50, "unknown"), reading(URINE, at(1), 50)],
    )
    report = silver_reconciliation(spark, data_dir)
    assert [
        get_query_plan(report).count(f"{kind}events.parquet")
        for kind in ("chart", "lab", "output")
    ] == [1, 1, 1]
    expected = [
        ("silver_creatinine", 5, 1, 1, 1, 2, 2, 4),
        ("silver_urine_output", 2, 0, 0, 1, 1, 0, 1),
        ("silver_vitals", 10, 5, 0, 2, 3, 1, 4),
    ]
    assert_rows_equal(report, expected)


def test_reconciliation_reports_extra_rows_in_stored_silver_table(spark, folder_of):
    data_dir = folder_of(outputevents=[reading(URINE, at(1), 50, "s1")])
    urine = Layers.open(spark, data_dir).urine
    TableStore(spark, data_dir).replace("silver_urine_output", urine.union(urine))
    report = silver_reconciliation(spark, data_dir).filter("raw_rows > 0")
    assert_rows_equal(
        report.select("kept_rows", "extra_rows", "silver_rows"), [(1, 1, 2)]
    )
