"""Tests for the silver tables, using examples small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    HEART_RATE,
    PRESSURE,
    UREA,
    URINE,
    WEIGHT,
    at,
    condition,
    encounter,
    patient,
    reading,
)
from wardline.definitions import NARROW_COMORBIDITIES, DEFAULT_DEFINITIONS, Definitions
from wardline.plans.layers import Layers
from wardline.sources.raw import RawTables


def january(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2150, 1, day, hour, minute, second)


EXAMPLE = {
    "patients": [patient("p1")],
    "encounters": [
        encounter("s1", "p1", january(10), january(13)),
        encounter("s2", "p1", january(15), january(17)),
        encounter("s3", "p9", january(30), january(31)),
    ],
    "chartevents": [
        reading(WEIGHT, None, 70, "s1"),
        reading(WEIGHT, january(20), 90, "s1"),
        reading(WEIGHT, january(15), 0, "s2"),
        reading(HEART_RATE, january(11), 80, "s1"),
        reading(HEART_RATE, january(11), 81, ""),
        reading(PRESSURE, january(16), 65, "s2"),
    ],
    "labevents": [
        reading(CREATININE, january(2, 23, 59, 59), 5.0),
        reading(CREATININE, january(3), 1.0),
        reading(CREATININE, january(10, 6), 0.75),
        reading(CREATININE, january(12, 6), 1.125),
        reading(CREATININE, january(17), 1.25),
        reading(UREA, january(11), 20),
        reading(UREA, january(25), 25),
    ],
    "outputevents": [
        reading(URINE, january(10), 100, "s1"),
        reading("226560", january(10, 6), 140, "s1"),
        reading(URINE, january(10, 7), 50, "s1"),
        reading(URINE, january(15, 1), 10, "s2"),
        reading(URINE, january(15, 8), 10, "s2"),
        reading(URINE, january(10), 10, "s7"),
        reading(URINE, january(10), 10),
    ],
    "conditions": [
        *(
            condition("p1", *code)
            for code in (("icd9", "5859"), ("icd10", "E119"), ("icd9", "4019"))
        ),
        *(
            condition("p2", *code)
            for code in (("icd10", "I509"), ("icd9", "0389"), ("icd10", "K746"))
        ),
        *(
            condition("p3", *code)
            for code in (("icd10", "E129"), ("icd10", "5859"), ("icd9", "995.91"))
        ),
    ],
}


@pytest.fixture
def layers_of(spark, folder_of):
    """Return a factory that builds Layers from EXAMPLE, with optional table or definition overrides."""
    return lambda definitions=DEFAULT_DEFINITIONS, **tables: Layers(
        RawTables(spark, folder_of(**EXAMPLE | tables)), definitions
    )


def test_stays_have_calendar_age_and_mean_weight(layers_of):
    expected = [
        ("s1", "p1", "F", 70, january(10), january(13), 80.0),
        ("s2", "p1", "F", 70, january(15), january(17), 0.0),
        ("s3", "p9", None, None, january(30), january(31), None),
    ]
    assert_rows_equal(layers_of().stays, expected)


def test_lab_result_joins_to_every_matching_stay(layers_of):
    expected = [
        ("s1", 1.0),
        ("s1", 0.75),
        ("s1", 1.125),
        ("s2", 0.75),
        ("s2", 1.125),
        ("s2", 1.25),
    ]
    assert_rows_equal(layers_of().creatinine.select("stay_id", "valuenum"), expected)


def test_stay_with_null_end_time_is_kept_but_matches_no_lab_results(layers_of):
    layers = layers_of(encounters=[encounter("s1", "p1", january(10), None)])
    assert (layers.stays.count(), layers.creatinine.count()) == (1, 0)


def test_baseline_is_earliest_result_with_ties_broken_by_lowest_value(layers_of):
    assert_rows_equal(layers_of().baselines, [("s1", 1.0), ("s2", 0.75)])
    tied_labs = [reading(CREATININE, january(3), value) for value in (1.0, 0.8, 0.9)]
    assert_rows_equal(layers_of(labevents=tied_labs).baselines, [("s1", 0.8)])


def test_labels(layers_of):
    expected = [
        ("s1", january(3), 1.0, 1.0, False, False, None, False),
        ("s1", january(10), None, None, None, None, False, False),
        ("s1", january(10, 6), 0.75, 1.0, False, False, False, False),
        ("s1", january(10, 7), None, None, None, None, True, True),
        ("s1", january(12, 6), 1.125, 1.0, True, True, None, True),
        ("s2", january(10, 6), 0.75, 0.75, False, False, None, False),
        ("s2", january(12, 6), 1.125, 0.75, True, True, None, True),
        ("s2", january(15, 1), None, None, None, None, False, False),
        ("s2", january(15, 8), None, None, None, None, None, False),
        ("s2", january(17), 1.25, 0.75, False, True, None, True),
        ("s7", january(10), None, None, None, None, None, False),
    ]
    assert_rows_equal(layers_of().labels, expected)


@pytest.mark.parametrize(("decimals", "spike"), [(None, False), (9, True)])
def test_increase_from_0_9_to_1_2_is_a_spike_only_with_rounding(
    layers_of, decimals, spike
):
    labs = [
        reading(CREATININE, january(4), 0.9),
        reading(CREATININE, january(4, 1), 1.2),
    ]
    labels_df = layers_of(
        Definitions(decimals=decimals), labevents=labs, outputevents=[]
    ).labels
    assert_rows_equal(
        labels_df.select("current_scr", "criteria_absolute_spike"),
        [(0.9, False), (1.2, spike)],
    )


def test_zero_at_same_timestamp_sets_spike_minimum_and_yields_null_ratio(layers_of):
    labs = [reading(CREATININE, january(4), 1.0), reading(CREATININE, january(4), 0.0)]
    labels_df = layers_of(labevents=labs, outputevents=[]).labels
    criteria_df = labels_df.select(
        "current_scr", "criteria_absolute_spike", "criteria_relative_rolling"
    )
    assert_rows_equal(criteria_df, [(0.0, False, None), (1.0, True, None)])


def test_label_join_fans_out_on_equal_timestamps_and_never_matches_nulls(layers_of):
    labels_df = layers_of(
        encounters=[encounter("s1", "p1", at(0), at(48))],
        labevents=[reading(CREATININE, at(8), 1.0)] * 2,
        outputevents=[reading(URINE, at(8), 100, "s1")] * 3
        + [reading(URINE, None, 200, "s1")] * 2,
    ).labels
    assert_rows_equal(
        labels_df.select("charttime", "criteria_urine_output"),
        [(at(8), False)] * 6 + [(None, False)] * 2,
    )


def test_whole_codes_excludes_item_id_substring_matches(layers_of):
    labs = [reading(f"1{CREATININE}", january(4), 1.0)]
    assert layers_of(labevents=labs).creatinine.count() == 1
    assert (
        layers_of(Definitions(whole_codes=True), labevents=labs).creatinine.count() == 0
    )


def test_vitals_appear_once_per_matching_stay(layers_of):
    distinct_rows = [
        ("s1", january(11), 80.0, "heart_rate"),
        ("s2", january(16), 65.0, "map"),
        ("s1", january(11), 20.0, "bun"),
        ("s2", january(11), 20.0, "bun"),
    ]
    assert_rows_equal(layers_of().vitals, [distinct_rows[0], *distinct_rows])
    assert_rows_equal(layers_of().vital_values, distinct_rows)


def test_comorbidities_with_default_and_narrow_prefixes(layers_of):
    unflagged_row = ("p3", 0, 0, 0, 0, 0, 0)
    assert_rows_equal(
        layers_of().comorbidities,
        [("p1", 1, 1, 0, 1, 0, 0), ("p2", 0, 0, 1, 0, 1, 1), unflagged_row],
    )
    narrow_layers = layers_of(Definitions(comorbidities=NARROW_COMORBIDITIES))
    assert_rows_equal(
        narrow_layers.comorbidities,
        [("p1", 1, 0, 0, 0, 0, 0), ("p2", 0, 0, 1, 0, 0, 0), unflagged_row],
    )


def test_comorbidities_use_only_first_diagnosis_coding(layers_of):
    codings = (
        "[{'system': 'icd10', 'code': 'J189'}, {'system': 'icd10', 'code': 'N183'}]"
    )
    flags_df = layers_of(
        conditions=[condition("p1", "icd10", "") | {"code": codings}]
    ).comorbidities
    assert flags_df.first().history_ckd == 0
