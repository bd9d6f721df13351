"""Sketch-based approximate profiles match the exact results within their error bounds."""

from __future__ import annotations

import bisect

import pytest

from tests.comparison import connect_duckdb, get_data_dir
from wardline.plain_sql import SqlStatements
from wardline.quality.profile import (
    QUANTILES,
    approx_item_quantiles,
    approx_patients_per_item,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


def query_exact_results(
    query_name: str, folder: str, num_key_columns: int
) -> dict[tuple, tuple]:
    with connect_duckdb(folder) as connection:
        rows = connection.execute(SqlStatements().standalone(query_name)).fetchall()
        return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact_by_key = query_exact_results("sorted_item_values", folder, 3)
    estimates = approx_item_quantiles(spark, folder).collect()
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        (values,) = exact_by_key[row[:3]]
        assert row.readings == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_approx_patient_and_stay_counts_are_within_tolerance(spark, folder):
    exact_by_key = query_exact_results("patients_per_item", folder, 2)
    estimates = approx_patients_per_item(spark, folder).collect()
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        reading_count, *distinct_counts = exact_by_key[row[:2]]
        assert row.readings == reading_count
        assert [row.patients, row.stays] == pytest.approx(distinct_counts, rel=0.04)
