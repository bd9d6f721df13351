"""Compare onsets before and after cleaning, with one stay per type of data quality issue."""

from __future__ import annotations

from tests.comparison import assert_rows_equal
from tests.records import (
    CREATININE,
    UREA,
    URINE,
    WEIGHT,
    at,
    encounter,
    reading,
    format_timestamp,
)
from wardline.quality.cleaning import onsets_after_cleaning


def with_quantity(record: dict, value: float, unit: str) -> dict:
    return record | {"valuequantity": str({"value": value, "unit": unit})}


def result(
    stay_id: str, hour: int, value: float, item_code: str = CREATININE, **overrides
) -> dict:
    return reading(
        item_code, at(hour), value, who=stay_id, id=f"{stay_id}{hour}", **overrides
    )


def test_reports_onset_change_for_each_data_quality_issue(spark, folder_of):
    expected = {
        "sound": "same",
        "micromoles": "lost",
        "withdrawn": "lost",
        "other_item": "later",
        "corrected": "later",
        "masked": "earlier",
        "resent": "gained",
        "pounds": "lost",
        "litres": "lost",
        "negative": "lost",
        "relabelled": "lost",
        "misfiled": "lost",
    }
    reissued_at = format_timestamp(at(50))
    labs = [
        *(result(stay_id, 0, 1.0) for stay_id in expected),
        result("sound", 5, 2.0),
        with_quantity(result("micromoles", 5, 0), 90, "µmol/L"),
        *(
            result("withdrawn", 5, 2.0),
            result("withdrawn", 5, 2.0, issued=reissued_at, status="entered-in-error"),
        ),
        *(result("other_item", 5, 2.0, f"1{CREATININE}"), result("other_item", 9, 2.0)),
        *(
            result("corrected", 5, 2.0),
            result("corrected", 5, 1.0, issued=reissued_at),
            result("corrected", 9, 2.0),
        ),
        *(
            result("relabelled", 5, 4.0),
            result("relabelled", 5, 4.0, UREA, issued=reissued_at),
        ),
        reading(CREATININE, None, None, who=None),
    ]
    weights = [
        reading(WEIGHT, at(0), 80, stay_id, who=stay_id)
        for stay_id in ("resent", "masked", "litres", "negative")
    ]
    weights.append(reading(WEIGHT, at(0), 80, "misfiled", who="sound"))
    outputs = [
        *[reading(URINE, at(8), 200, "resent"), reading(URINE, at(8), 200, "masked")]
        * 2,
        reading(URINE, at(20), 10, "masked"),
        reading(URINE, at(8), 300, "pounds"),
        with_quantity(reading(URINE, at(8), 0, "litres"), 0.6, "L"),
        reading(URINE, at(8), -600, "negative"),
        reading(URINE, at(8), 10, "misfiled"),
        reading(URINE, None, 5, "nowhere"),
    ]
    folder = folder_of(
        encounters=[encounter(stay_id, stay_id, at(0), at(48)) for stay_id in expected],
        chartevents=[
            *weights,
            with_quantity(reading(WEIGHT, at(0), 0, "pounds", who=None), 176, "lb"),
        ],
        labevents=labs,
        outputevents=outputs,
    )
    assert_rows_equal(
        onsets_after_cleaning(spark, folder).select("stay_id", "change"),
        expected.items(),
    )
